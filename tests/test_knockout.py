"""Tests for canonical name pagination and prompt-only resolvers. All names and responses are synthetic."""

import random

import pyarrow as pa
import pytest

from beamledger.jobs.cleaning import submit_vendor_requests
from beamledger.plans.ballots import paginate_names
from beamledger.services.calls import CallJournal, CallPolicy, Reply
from beamledger.services.knockout import TournamentResolver, make_prompt_client
from tests.brute_force import names

FAST_POLICY = CallPolicy(calls_per_second=1e6, connections=2, retries=0)


def make_canon_df(spark, canonical_names):
    return spark.createDataFrame(pa.table({"canon": canonical_names}))


def run_tournament(
    workspace, client, page_size, labels, canonical_names, retry_failed=False
):
    requests_df = workspace.spark.createDataFrame(
        pa.table({"request": labels, "prompt": labels})
    )
    resolver = TournamentResolver(
        CallJournal(workspace), client, FAST_POLICY, page_size
    )
    attempts_df = resolver.work_off(
        requests_df, make_canon_df(workspace.spark, canonical_names), retry_failed
    )
    return {row.request: row.body for row in attempts_df.orderBy("reply_id").collect()}


@pytest.mark.parametrize("page_size", [7, 40])
def test_pagination_of_long_lists_matches_sequential_reference(cramped, page_size):
    rng = random.Random(page_size)
    lengths = [0, 1, 2, 3, 5, 9, 17, 36, 37, 38, 39, 900]
    names_by_group = {
        group: sorted(
            {
                "".join(rng.choices("aZé𝒳\n", k=rng.choice(lengths)))
                for _ in range(count)
            }
        )
        for group, count in (("long", 300), ("short", 2), (None, 40))
    }
    rows = [
        (group, name)
        for group, group_names in names_by_group.items()
        for name in group_names * 2
    ]
    pages = paginate_names(
        cramped.createDataFrame(rows, "label string, canon string"),
        page_size,
        ["label"],
    ).collect()
    assert {(page.label, page.page_no): page.options for page in pages} == {
        (group, page_no): "\n".join(entries)
        for group, group_names in names_by_group.items()
        for page_no, entries in enumerate(names.filled_pages(group_names, page_size), 1)
    }


def test_tournament_selects_from_50k_names_within_prompt_size_limit(workspace):
    def choose_nearest(prompt):
        label, _, options = prompt.partition("\n\nThe canon:\n")
        if len(options) > 1_000:
            raise ValueError("The prompt is too long.")
        return min(
            (line[2:] for line in options.split("\n")),
            key=lambda name: abs(int(name[6:]) - int(label)),
        )

    canonical_names = [f"Maker {n}" for n in range(50_000)]
    labels = ["0", "9999", "31415", "49999"]
    assert run_tournament(
        workspace, make_prompt_client(choose_nearest), 1_000, labels, canonical_names
    ) == {n: f"Maker {n}" for n in labels}
    first_round_calls = len(labels) * len(
        names.filled_pages(sorted(canonical_names), 1_000)
    )
    assert (
        first_round_calls
        < CallJournal(workspace).attempts("vendor_page").count()
        < 1.02 * first_round_calls
    )


def test_tournament_handles_new_name_proposals_failures_and_oversized_names(workspace):
    canonical_names = [
        "Alpha",
        "Beta",
        "Delta",
        "Gamma",
        "Overlong Magnet Works Company",
        "Overlong Vacuum Works Company",
    ]

    def fake_client(row, timeout_seconds):
        label, _, options = row["prompt"].partition("\n\nThe canon:\n")
        if label == "Broken":
            return Reply(500) if "Delta" in options else Reply(200, "NEW:Broken")
        if label == "Unlisted":
            return Reply(200, "NEW:Rare" if "Beta" in options else "NEW:Usual")
        return Reply(200, f' "{options}" ' if "Overlong" in options else "NEW:None")

    labels = ["Broken", "Unlisted", "Overlong Vacum Works Company"]
    assert run_tournament(workspace, fake_client, 15, labels, canonical_names) == dict(
        zip(labels, [None, "NEW:Usual", canonical_names[-1]])
    )
    calls_before_retry = CallJournal(workspace).attempts("vendor_page").count()
    assert (
        run_tournament(
            workspace,
            make_prompt_client(lambda _: "Delta"),
            15,
            labels,
            canonical_names,
            retry_failed=True,
        )["Broken"]
        == "Delta"
    )
    assert (
        CallJournal(workspace).attempts("vendor_page").count()
        == calls_before_retry + 1
        == 3 * 4 + 1
    )


def test_job_saves_one_response_per_pending_request(workspace, odd):
    last_option_client = make_prompt_client(lambda prompt: prompt.rpartition("\n- ")[2])
    submit_vendor_requests(workspace, 120, last_option_client, FAST_POLICY)
    pending_labels = [
        row["request"]
        for row in names.resolver_requests(odd)
        if row["service"] == "vendor"
    ]
    last_vendor = max(names.representatives(odd).values())
    assert sorted(workspace.load("vendor_answers").collect()) == [
        (label, last_vendor) for label in sorted(pending_labels)
    ]
