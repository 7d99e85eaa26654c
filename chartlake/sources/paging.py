"""Executor-side pagination for live searches.

This module has no intra-package imports, so it can be shipped with tasks without being installed on executors.
"""

import http.client
import json
import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import count
from urllib.parse import urlsplit, urlunsplit

# Total attempts per URL, and the backoff after the first failure.
DEFAULT_ATTEMPTS, DEFAULT_BACKOFF_SECONDS = 3, 2

# Search parameter that requests the match count instead of the records.
COUNT_ONLY_PARAM = "_summary=count"

# Takes a URL, an Accept media type and a timeout. Returns the content type and body, or raises.
Transport = Callable[[str, str, float], tuple[str | None, str]]


def http_get(url: str, accept: str, timeout_seconds: float) -> tuple[str | None, str]:
    """Send a GET request on a new connection. Next links are server-supplied, so only HTTP(S) URLs are allowed."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(f"Not an HTTP URL: {url}")
    request = urllib.request.Request(url, headers={"Accept": accept})
    with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
        return response.headers.get("Content-Type"), response.read().decode(
            response.headers.get_content_charset("utf-8")
        )


class KeepAliveTransport:
    """The default transport. Reuses the connection to the most recent server to avoid a handshake per page.

    Redirects and proxied requests fall back to `http_get`.
    """

    def __init__(self) -> None:
        self._server: tuple | None = None
        self._connection: http.client.HTTPConnection | None = None

    def __call__(
        self, url: str, accept: str, timeout_seconds: float
    ) -> tuple[str | None, str]:
        scheme, host, path, query, _ = urlsplit(url)
        connection_cls = {
            "http": http.client.HTTPConnection,
            "https": http.client.HTTPSConnection,
        }.get(scheme)
        if connection_cls is None or (
            scheme in urllib.request.getproxies()
            and not urllib.request.proxy_bypass(host)
        ):
            return http_get(url, accept, timeout_seconds)
        is_reused = self._server == (scheme, host, timeout_seconds)
        if not is_reused:
            self.close()
            self._server, self._connection = (
                scheme,
                host,
                timeout_seconds,
            ), connection_cls(host, timeout=timeout_seconds)
        try:
            self._connection.request(
                "GET",
                urlunsplit(("", "", path or "/", query, "")),
                headers={"Accept": accept},
            )
            response = self._connection.getresponse()
            body = response.read()
        except Exception as error:
            self.close()
            # The server may close an idle connection at any time, so reconnect instead of failing the request.
            if is_reused and isinstance(error, ConnectionError):
                return self(url, accept, timeout_seconds)
            raise
        if response.status >= 400:
            raise OSError(f"HTTP {response.status} {response.reason}")
        if response.status >= 300:
            return http_get(url, accept, timeout_seconds)
        return response.headers.get("Content-Type"), body.decode(
            response.headers.get_content_charset("utf-8")
        )

    def close(self) -> None:
        if self._connection:
            self._connection.close()
        self._server = self._connection = None

    def __reduce__(self) -> tuple:
        """Pickle without connection state, so each task opens its own connection."""
        return type(self), ()


@dataclass(frozen=True)
class Paginator:
    """Follows next links, retrying any error with linear backoff (`backoff_seconds` times the attempts so far)."""

    timeout_seconds: float = 120
    attempts: int = DEFAULT_ATTEMPTS
    backoff_seconds: float = DEFAULT_BACKOFF_SECONDS
    accept: str = "application/fhir+json"
    transport: Transport = field(default_factory=KeepAliveTransport)
    sleep: Callable[[float], None] = time.sleep

    def follow(self, url: str, max_pages: int | None = None) -> Iterator[dict]:
        """Lazily paginate a search, yielding one request record per page. Timestamps are epoch microseconds."""
        visited_urls = set()
        for page_no in count():
            if not url or url in visited_urls:
                return
            visited_urls.add(url)
            request = (
                {"state": "pending"} if page_no == max_pages else self._request(url)
            )
            yield {"page_no": page_no, "api_url": url, **request}
            url = request.get("next_url")

    def count_matches(self, url: str) -> int | None:
        """Return the search's match count, or None if the server does not report one on the first attempt."""
        try:
            _, body = self.transport(
                f"{url}&{COUNT_ONLY_PARAM}", self.accept, self.timeout_seconds
            )
            match_count = json.loads(body)["total"]
        except Exception:
            return None
        return (
            match_count
            if type(match_count) is int and 0 <= match_count < 2**63
            else None
        )

    def _request(self, url: str) -> dict:
        request = {"state": "failed", "requested_at": time.time_ns() // 1000}
        for attempt in range(1, self.attempts + 1):
            if attempt > 1:
                self.sleep(self.backoff_seconds * (attempt - 1))
            try:
                content_type, body = self.transport(
                    url, self.accept, self.timeout_seconds
                )
                page = _parse_page_metadata(
                    body, is_xml="xml" in f"{content_type} {self.accept}".lower()
                )
            except Exception as error:
                request["error"] = repr(error)
            else:
                success_fields = {
                    "state": "answered",
                    "attempt": attempt,
                    "responded_at": time.time_ns() // 1000,
                }
                return request | page | success_fields
        return request


def _parse_page_metadata(body: str, is_xml: bool) -> dict:
    """Extract pagination metadata from a response body. Raise if a non-XML body is not a JSON object."""
    if is_xml:
        return {"format": "xml", "body": body, "entry_count": 0}
    bundle = json.loads(body)
    if not isinstance(bundle, dict):
        raise ValueError("The body is not a JSON object")
    links, entries = (
        value if isinstance(value, list) else []
        for value in map(bundle.get, ("link", "entry"))
    )
    next_urls = [
        link.get("url")
        for link in links
        if isinstance(link, dict) and link.get("relation") == "next"
    ]
    next_url = next_urls[0] if next_urls and isinstance(next_urls[0], str) else None
    return {
        "format": "json",
        "body": body,
        "entry_count": len(entries),
        "next_url": next_url,
    }
