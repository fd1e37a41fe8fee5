"""Detect stale crawls in a saved report so that a run recomputes only those."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from typing import Any

from beamledger.sources.files import read_text, write_text
from beamledger.sources.workspace import Workspace

_MANIFEST_FILE = "record.json"


class IncrementalRefresh:
    """Track stale crawls using the per-crawl input digest recorded in each output.

    The digest covers the crawl's rows, the run's ``settings``, the ``lookup_tables``, and the store versions,
    ignoring store changes made by report runs. A crawl is up to date only if every output records its current
    digest and the run that wrote those outputs completed.
    """

    def __init__(
        self, workspace: Workspace, settings: str, lookup_tables: Sequence[str]
    ) -> None:
        self.workspace = workspace
        self._record = workspace.output("stores/report_inputs")
        latest_path = self._record.latest()
        manifest = (
            json.loads(read_text(workspace.spark, f"{latest_path}/{_MANIFEST_FILE}"))
            if latest_path
            else {}
        )
        self._finished = manifest.get("finished", {})
        self._stores_as_given = (
            manifest["given"]
            if manifest.get("left") == self._stores()
            else self._stores()
        )
        self._shared = _digest(
            settings, self._stores_as_given, workspace.tables.digest(*lookup_tables)
        )

    def outdated(
        self,
        crawl_digests: Mapping[int, str],
        output_names: Sequence[str],
        chained: bool,
    ) -> dict[int, str]:
        """Return the input digest of each stale crawl, given the digests of the crawls' rows in ``crawl_digests``.

        If ``chained`` is true, each crawl also depends on all earlier crawls.
        """
        saved_digests = [
            self._finished,
            *(self.workspace.output(name).manifest().notes for name in output_names),
        ]
        stale_crawls, digest = {}, None
        for crawl_no in sorted(crawl_digests):
            digest = _digest(
                self._shared, crawl_digests[crawl_no], digest if chained else None
            )
            if (chained and stale_crawls) or any(
                saved.get(str(crawl_no)) != digest for saved in saved_digests
            ):
                stale_crawls[crawl_no] = digest
        return stale_crawls

    def finish(self, input_digests: Mapping[int, str]) -> None:
        """Mark crawls complete and record the store versions, so the report's own writes invalidate nothing."""
        completed = self._finished | {
            str(crawl_no): digest for crawl_no, digest in input_digests.items()
        }
        manifest = json.dumps(
            {
                "finished": completed,
                "given": self._stores_as_given,
                "left": self._stores(),
            }
        )
        self._record.publish(
            lambda path: write_text(
                self.workspace.spark, f"{path}/{_MANIFEST_FILE}", manifest
            )
        )

    def _stores(self) -> list[str]:
        stores = [
            self.workspace.accepted_names,
            self.workspace.geocodes,
            *self.workspace.caches.values(),
        ]
        return [(store.folder.latest() or "").rpartition("/")[2] for store in stores]


def _digest(*parts: Any) -> str:
    return hashlib.sha256(json.dumps(parts).encode()).hexdigest()[:32]
