"""Single-attempt HTTP clients. API keys are read from the executors' environment and never written to a table."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from http.client import HTTPException
from typing import Any
from urllib import request as http
from urllib.error import HTTPError
from urllib.parse import urlencode

from beamledger.services.calls import Reply

_BAD_REQUEST, _BAD_GATEWAY = 400, 502


@dataclass(frozen=True)
class Geocoder:
    """Client for an OpenStreetMap-style search endpoint that returns a JSON array of places."""

    url: str
    key_variable: str | None = None

    def __call__(self, row: dict, timeout_seconds: float) -> Reply:
        auth_params = (
            {"key": os.environ[self.key_variable]} if self.key_variable else {}
        )
        query = urlencode(
            {"q": row["request"], "format": "json", "limit": 1, **auth_params}
        )
        return _read(_send_request(f"{self.url}?{query}", timeout_seconds), json.dumps)


@dataclass(frozen=True)
class WebSearch:
    """Client for a search endpoint that returns a JSON object with the results in its ``organic`` field."""

    url: str
    key_variable: str | None = None

    def __call__(self, row: dict, timeout_seconds: float) -> Reply:
        headers = (
            {"X-API-KEY": os.environ[self.key_variable]} if self.key_variable else {}
        )
        return _read(
            _send_request(self.url, timeout_seconds, headers, {"q": row["request"]}),
            json.dumps,
        )


@dataclass(frozen=True)
class ChatModel:
    """Client for a chat-completions endpoint. Sends the row's ``prompt`` and returns the completion as the body."""

    url: str
    model: str
    key_variable: str | None = None

    def __call__(self, row: dict, timeout_seconds: float) -> Reply:
        headers = (
            {"Authorization": f"Bearer {os.environ[self.key_variable]}"}
            if self.key_variable
            else {}
        )
        payload = {
            "model": self.model,
            "temperature": 0,
            "messages": [{"role": "user", "content": row["prompt"]}],
        }
        reply = _send_request(self.url, timeout_seconds, headers, payload)
        return _read(
            reply, lambda response: response["choices"][0]["message"]["content"]
        )


def fetch_page(row: dict, timeout_seconds: float) -> Reply:
    """Fetch a web page. URLs are untrusted input, so schemes other than http and https are rejected."""
    if not row["request"].lower().startswith(("http://", "https://")):
        return Reply(_BAD_REQUEST)
    return _send_request(row["request"], timeout_seconds)


def _send_request(
    url: str,
    timeout_seconds: float,
    headers: dict | None = None,
    payload: dict | None = None,
) -> Reply:
    headers = {"User-Agent": "beamledger", **(headers or {})}
    if payload is not None:
        headers["Content-Type"] = "application/json"
    try:
        request = http.Request(
            url, None if payload is None else json.dumps(payload).encode(), headers
        )
        with http.urlopen(request, timeout=timeout_seconds) as response:
            return Reply(
                response.status,
                _decode(response.read(), response.headers.get_content_charset("utf-8")),
            )
    except HTTPError as error:
        retry_after = error.headers.get("Retry-After", "")
        return Reply(
            error.code, None, float(retry_after) if retry_after.isdecimal() else 0
        )
    except HTTPException:
        return Reply(None)
    except ValueError:
        return Reply(_BAD_REQUEST)


def _read(reply: Reply, extract_body: Callable[[Any], str]) -> Reply:
    """Extract the body from a successful reply's JSON. Malformed JSON counts as a server error, so it is retried."""
    if reply.status is None or reply.status >= _BAD_REQUEST:
        return reply
    try:
        return reply._replace(body=extract_body(json.loads(reply.body)))
    except (ValueError, LookupError, TypeError):
        return reply._replace(status=_BAD_GATEWAY)


def _decode(content: bytes, charset: str) -> str:
    try:
        return content.decode(charset, errors="replace")
    except LookupError:
        return content.decode(errors="replace")
