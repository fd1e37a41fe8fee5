"""Query the resolver with every page of canonical names, then reduce its answers to one per request."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame

from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured, measure, write_through
from beamledger.plans import ballots
from beamledger.plans.replies import get_latest_answers
from beamledger.services.calls import CallJournal, CallPolicy, Client, Reply


def make_prompt_client(resolver: Callable[[str], str]) -> Client:
    """Wrap a function that maps prompt text to answer text as a ``Client``."""
    return lambda row, timeout_seconds: Reply(200, resolver(row["prompt"]))


class TournamentResolver:
    """Selects canonical names using ``client``, with at most ``page_size`` code points of names per prompt.

    Every ballot (a request for one label and one page) is logged under the service 'vendor_page', so an interrupted
    tournament can resume. The final result is logged under 'vendor' as if it were the reply to a single call.
    """

    def __init__(
        self, journal: CallJournal, client: Client, policy: CallPolicy, page_size: int
    ) -> None:
        self.journal = journal
        self.client = client
        self.policy = policy
        self.page_size = page_size

    def work_off(
        self,
        requests: DataFrame,
        canonical_names: DataFrame,
        retry_failed: bool = False,
    ) -> DataFrame:
        """Resolve each distinct ``request`` not yet in the journal using its ``prompt``, and return all attempts.

        A request fails if any of its ballots fails, since the correct name may be on that page. With
        ``retry_failed``, such requests are retried and only their failed ballots are sent again.
        """
        pending = self.journal.pending("vendor", requests, retry_failed)
        if pending.rows:
            questions = pending.view(
                lambda df: df.selectExpr("request AS label", "prompt AS question")
            )
            resolved = questions.frame.join(
                self._settle(questions, canonical_names, retry_failed), "label", "left"
            )
            columns = [
                "label AS request",
                "if(body IS NULL, NULL, 200) AS http_status",
                "body",
                "now() AS replied_at",
            ]
            self.journal.log("vendor", resolved.selectExpr(*columns))
        return self.journal.attempts("vendor")

    def _settle(
        self, questions: Measured, canonical_names: DataFrame, retry_failed: bool
    ) -> DataFrame:
        """Run elimination rounds and return ``label`` and ``body``.

        Each round keeps at most one candidate per label and page, so few rounds are needed.
        """
        pages = measure(ballots.paginate_names(canonical_names, self.page_size))
        votes = self._vote(
            ballots.build_initial_ballots(questions.frame, pages),
            questions,
            pages,
            retry_failed,
        )
        results = []
        while True:
            votes = write_through(votes)
            vote_counts = write_through(ballots.count_votes(votes).where("NOT failed"))
            results.append(vote_counts.where("nominees < 2").select("label", "body"))
            unresolved = measure(vote_counts.where("nominees > 1").select("label"))
            if not unresolved.rows:
                return reduce(DataFrame.union, results)
            candidates = lookup_join(
                votes.selectExpr("label", "nominee AS canon").dropna(),
                unresolved,
                "label",
                "semi",
            )
            pages = measure(
                ballots.paginate_names(candidates, self.page_size, ["label"])
            )
            multi_name_pages, single_name_pages = (
                pages.frame.where(f"size(names) {condition}")
                for condition in ("> 1", "= 1")
            )
            active_labels = measure(multi_name_pages.select("label").distinct())
            singletons = single_name_pages.selectExpr("label", "names[0] AS canon")
            # If no two names fit on one page, the resolver cannot compare them, so fall back to similarity.
            results.append(
                ballots.pick_most_similar(
                    lookup_join(singletons, active_labels, "label", "anti")
                )
            )
            carried_over = lookup_join(
                singletons, active_labels, "label", "semi"
            ).select("label", "canon", "canon")
            votes = self._vote(
                multi_name_pages.select("label", "page_digest"),
                questions,
                pages,
                retry_failed,
            ).union(carried_over)

    def _vote(
        self,
        ballots_df: DataFrame,
        questions: Measured,
        pages: Measured,
        retry_failed: bool,
    ) -> DataFrame:
        requests = ballots_df.withColumn("request", ballots.ballot_key())
        add_prompts = partial(ballots.with_prompts, questions=questions, pages=pages)
        attempts = self.journal.work_off(
            "vendor_page", requests, self.client, self.policy, retry_failed, add_prompts
        )
        return ballots.parse_votes(
            requests, get_latest_answers(attempts, "request"), pages
        )
