"""Test external service calls with stub clients. All URLs, API keys and responses are fake."""

import io
import json
from email.message import Message
from functools import partial
from itertools import pairwise
from pathlib import Path
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from beamledger.jobs.backlog import process_backlog
from beamledger.jobs.cleaning import build_cleaner
from beamledger.jobs.report import ReportOptions, run_report
from beamledger.plans.blurbs import validate_blurbs
from beamledger.plans.evidence import build_evidence_lists, with_stored_evidence
from beamledger.plans.replies import geocoder_outcomes
from beamledger.plans.vendors import count_labels
from beamledger.schemas import TABLES
from beamledger.services import http_clients
from beamledger.services.calls import CallJournal, CallPolicy, Reply
from beamledger.services.live import LiveServices
from beamledger.services.recorded import RecordedServices
from beamledger.session import run_concurrently
from tests.brute_force import evidence, geography, names
from tests.brute_force.basics import group_rows
from tests.comparison import assert_same_rows, collect_dicts
from tests.odd_tables import START

FAST_POLICY = CallPolicy(calls_per_second=10_000, connections=2, backoff_seconds=0.001)


def make_requests_df(workspace, *texts):
    return workspace.spark.createDataFrame(
        [(text,) for text in texts], "request string"
    )


def seconds_between(attempts):
    return [
        (later["replied_at"] - earlier["replied_at"]).total_seconds()
        for earlier, later in pairwise(attempts)
    ]


def test_retries_only_transient_failures_with_exponential_backoff(workspace):
    def client(row, timeout_seconds):
        row["tries"] = row.get("tries", 0) + 1
        if row["request"] == "slow":
            raise TimeoutError
        if row["request"] == "busy" and row["tries"] == 1:
            return Reply(429, retry_after_seconds=0.3)
        return Reply(
            {"gone": 404, "broken": 500}.get(row["request"], 200), str(timeout_seconds)
        )

    policy = CallPolicy(
        calls_per_second=1000, connections=2, timeout_seconds=7, backoff_seconds=0.1
    )
    attempts_df = CallJournal(workspace).work_off(
        "page",
        make_requests_df(workspace, "fine", "busy", "gone", "broken", "slow"),
        client,
        policy,
    )
    attempts = group_rows(collect_dicts(attempts_df.orderBy("reply_id")), "request")
    statuses = {
        request: [attempt["http_status"] for attempt in group]
        for request, group in attempts.items()
    }
    assert statuses == {
        "fine": [200],
        "busy": [429, 200],
        "gone": [404],
        "broken": [500] * 3,
        "slow": [None] * 3,
    }
    assert attempts["fine"][0]["body"] == "7"
    assert seconds_between(attempts["busy"])[0] >= 0.4
    assert all(
        delay >= min_delay
        for delay, min_delay in zip(seconds_between(attempts["broken"]), (0.1, 0.2))
    )


def test_rate_limit_applies_across_all_connections(workspace):
    policy = CallPolicy(calls_per_second=20, connections=4)
    attempts_df = CallJournal(workspace).work_off(
        "page",
        make_requests_df(workspace, *map(str, range(28))),
        lambda *_: Reply(200),
        policy,
    )
    assert (
        sum(seconds_between(collect_dicts(attempts_df.orderBy("replied_at"))))
        >= (28 - 4) / 20 - 0.01
    )


def test_journal_records_all_attempts_for_concurrent_services(workspace):
    journal = CallJournal(workspace)
    requests_df = make_requests_df(workspace, "a", "b")
    steps = [
        partial(
            journal.work_off, service, requests_df, lambda *_: Reply(200), FAST_POLICY
        )
        for service in ("page", "search")
    ]
    assert [
        attempts_df.count() for attempts_df in run_concurrently(workspace.spark, *steps)
    ] == [2, 2]


def test_restart_skips_requests_already_in_journal(workspace):
    journal_dir = Path(workspace.store_path("calls/page"))

    def crashing_client(row, timeout_seconds):
        if any(journal_dir.glob("*/_COMPLETE")):
            raise RuntimeError("stopped")
        return Reply(404, "first run")

    journal = CallJournal(workspace)
    requests_df = make_requests_df(workspace, *map(str, range(12)))
    policy = CallPolicy(calls_per_second=1000, connections=1, requests_per_wave=4)
    with pytest.raises(Exception, match="stopped"):
        journal.work_off("page", requests_df, crashing_client, policy)
    committed_count = journal.attempts("page").count()
    attempts_df = journal.work_off(
        "page", requests_df, lambda *_: Reply(200, "second run"), policy
    )
    assert 0 < committed_count == attempts_df.where("body = 'first run'").count()
    assert sorted(int(row.request) for row in attempts_df.collect()) == list(range(12))

    attempts_df = journal.work_off(
        "page",
        requests_df,
        lambda *_: Reply(200, "third run"),
        policy,
        retry_failed=True,
    )
    assert attempts_df.select("reply_id").distinct().count() == 12 + committed_count


def test_process_backlog_skips_recorded_requests_and_is_idempotent(workspace, odd):
    clients = dict.fromkeys(
        ("country", "vendor", "geocoder", "search"), lambda *_: Reply(403)
    )
    clients["page"] = lambda *_: Reply(200, "<p>")
    recorded_df = (
        RecordedServices(workspace.tables)
        .attempts()
        .where("http_status < 400 AND body IS NOT NULL")
    )
    services = LiveServices(
        workspace, clients, dict.fromkeys(clients, FAST_POLICY), recorded_df
    )
    outcomes = collect_dicts(process_backlog(workspace, services))

    requests = {
        service: {row["request"] for row in rows}
        for service, rows in group_rows(outcomes, "service").items()
    }
    assert requests["page"] == {row["url"] for row in evidence.page_fetch_worklist(odd)}
    assert requests["vendor"] | requests["country"] == {
        row["request"] for row in names.resolver_requests(odd)
    }
    assert not requests["search"] & evidence.newest_results(odd).keys()
    cities = geography.geocode_worklist(odd, assisted=True)
    assert requests["geocoder"] <= {
        city[query] for city in cities for query in ("first_query", "second_query")
    }
    assert all(
        (row["outcome"] == "answered") == (row["service"] == "page") for row in outcomes
    )
    assert_same_rows(process_backlog(workspace, services), outcomes)


def test_report_runs_with_live_services(workspace):
    search_body = json.dumps(
        {"organic": [{"title": "Live", "link": "https://live.example/", "position": 1}]}
    )
    clients = {
        "country": lambda row, _: Reply(
            200, "Ünland" if row["request"] == "Voidia" else "?"
        ),
        "vendor": lambda row, _: Reply(
            200, "NEW:Live Works" if "The canon" in row["prompt"] else None
        ),
        "geocoder": lambda row, _: Reply(
            200, '[{"lat": 1, "lon": 2}]' if row["request"].endswith(", UNL") else "[]"
        ),
        "search": lambda row, _: Reply(200, search_body),
        "page": lambda row, _: Reply(200, "<b>Makes tracers</b>"),
        "blurb": lambda row, _: Reply(
            200, "Informed." if "Makes tracers" in row["prompt"] else "Uninformed."
        ),
    }
    services = LiveServices(workspace, clients, dict.fromkeys(clients, FAST_POLICY))
    options = ReportOptions(
        countries=["ünland"], maps=True, resolver=True, web_evidence=True
    )
    report = run_report(workspace, options, services)
    (country,) = report.overview.collect()
    assert (country.blurb, country.source_links) == (
        "Informed.",
        ["https://live.example/"],
    )
    assert country.points > 0
    assert report.clean.where("country = 'Voidia'").isEmpty()
    assert not report.clean.where("manufacturer = 'Live Works'").isEmpty()


@pytest.mark.parametrize("page_size", [1_000_000, 80])
def test_resolver_prompts_cover_all_canonical_vendors(workspace, odd, page_size):
    echo_clients = {"vendor": lambda row, _: Reply(400, row["prompt"])}
    services = LiveServices(
        workspace, echo_clients, {"vendor": FAST_POLICY}, page_size=page_size
    )
    build_cleaner(workspace, services).resolve_vendors(
        count_labels(workspace.tables["registry_raw"])
    )
    options_by_question = {}
    for attempt in services.journal.attempts("vendor_page").collect():
        question, _, options_text = attempt.body.partition("\n\nThe canon:\n- ")
        options_by_question.setdefault(question, []).extend(options_text.split("\n- "))
    assert len(options_by_question) == len(
        {row["lookup"] for row in names.vendor_resolve(odd) if row["method"] == "raw"}
    )
    assert all(
        sorted(options) == sorted(set(names.representatives(odd).values()))
        for options in options_by_question.values()
    )


def test_json_with_duplicate_keys_is_valid(spark):
    bodies = [
        '[{"lat":1,"lon":2},{"a":1,"a":1}]',
        '[{"lat":9,"lat":"1","lon":2}, 5]',
        '["{\\"lat\\":1,\\"lon\\":2}"]',
    ]
    replies = [
        (number, "geocoder", str(number), 200, body, START)
        for number, body in enumerate(bodies)
    ]
    outcomes_df = geocoder_outcomes(
        spark.createDataFrame(replies, TABLES["service_replies"])
    ).orderBy("request")
    assert outcomes_df.select("outcome", "lat").collect() == [
        ("hit", 1.0),
        ("hit", 1.0),
        ("failed", None),
    ]

    site = {"country": "Arland", "facility": "Clinic", "top_city": "Avel"}
    cache_entry = (
        evidence.build_search_queries(site)[0]["site_key"],
        '{"a":1,"a":1,"results":[{"link":"x","link":"y","pos":"?"}]}',
    )
    cache_df = spark.createDataFrame(
        [cache_entry], "cache_key string, cache_value string"
    )
    evidence_df = build_evidence_lists(
        with_stored_evidence(spark.createDataFrame([site]), cache_df)
    )
    assert evidence_df.select("origin", "links").collect() == [("cache", ["y"])]


def test_validate_blurbs_checks_sentence_count_truncation_and_citations(spark):
    expected = {
        "It has 16.5 MeV. St. Orvel owns it!\xa0Why? ... [source: a.b]. It runs. And": (
            6,
            False,
            1,
            0,
            True,
        ),
        "Fine. " * 6 + "[source: c][source: c] [source: p]": (6, False, 3, 2, False),
        "Fine. " * 10 + "More…": (11, True, 0, 0, False),
    }
    rows = [("Arland", text, "reply", text, ["a.b", None], ["p"]) for text in expected]
    sites_df = spark.createDataFrame(
        rows, ["country", "facility", "origin", "blurb", "links", "page_urls"]
    )
    validated_df = validate_blurbs(
        sites_df.drop("links", "page_urls"), sites_df.drop("blurb")
    )
    actual_df = validated_df.select(
        "facility", "sentences", "cut_off", "citations", "unsupported", "passed"
    )
    assert {row[0]: row[1:] for row in actual_df.collect()} == expected


@pytest.fixture
def network(monkeypatch):
    """Stub ``urlopen`` to record each request and return the next queued response, or raise it if an exception."""
    sent_requests, responses = [], []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        response = responses.pop(0)
        if isinstance(response, Exception):
            raise response
        return addinfourl(io.BytesIO(response), Message(), request.full_url, 200)

    monkeypatch.setattr(http_clients.http, "urlopen", fake_urlopen)
    monkeypatch.setenv("TEST_SERVICE_KEY", "made-up-key")
    return sent_requests, responses


def test_http_clients_build_expected_requests(network, workspace):
    sent_requests, responses = network
    responses += [
        b"[]",
        b"{}",
        b'{"choices": [{"message": {"content": "Arland"}}]}',
        b"garbled",
    ]
    client_config = {
        "url": "https://service.example/v1",
        "key_variable": "TEST_SERVICE_KEY",
    }
    settings = {
        "geocoder": {"client": client_config},
        "search": {"client": client_config},
        "country": {"client": {**client_config, "model": "m"}},
    }
    clients = LiveServices.from_settings(workspace, settings).clients
    row = {"request": "Avel & Co, ARL", "prompt": "Which?"}

    assert [client(row, 1) for client in clients.values()] == [
        Reply(200, "[]"),
        Reply(200, "{}"),
        Reply(200, "Arland"),
    ]
    assert (
        sent_requests[0].full_url
        == "https://service.example/v1?q=Avel+%26+Co%2C+ARL&format=json&limit=1&key=made-up-key"
    )
    assert (
        json.loads(sent_requests[1].data),
        sent_requests[1].get_header("X-api-key"),
    ) == ({"q": row["request"]}, "made-up-key")
    assert json.loads(sent_requests[2].data)["messages"] == [
        {"role": "user", "content": "Which?"}
    ]
    assert clients["country"](row, 1).status == 502


def test_fetch_page_returns_http_errors_and_rejects_non_http_schemes(network):
    sent_requests, responses = network
    responses.append(
        HTTPError("https://site.example/", 429, "Slow down", {"Retry-After": "3"}, None)
    )
    assert http_clients.fetch_page({"request": "https://site.example/"}, 1) == Reply(
        429, None, 3
    )
    assert http_clients.fetch_page({"request": "file:///etc/hostname"}, 1) == Reply(400)
    assert len(sent_requests) == 1
