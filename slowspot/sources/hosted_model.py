"""HTTP client for a hosted model that implements the common chat completions API."""

import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable
from functools import partial
from http import HTTPStatus

from slowspot.operators.inference import (
    CallError,
    CallPolicy,
    ChatRequest,
    Client,
    Completion,
    Model,
)

TOKEN_VARIABLE = "SLOWSPOT_API_TOKEN"

# Allows 16 concurrent calls. A crash loses at most about 10,000 billed responses.
HOSTED_POLICY = CallPolicy(
    max_attempts=3, max_tasks=4, calls_per_task=4, wave_size=10_000
)

_RETRYABLE_STATUSES = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)


def hosted_model(
    name: str,
    base_url: str,
    token_variable: str | None = TOKEN_VARIABLE,
    timeout_seconds: float = 300,
    send: Callable = urllib.request.urlopen,
) -> Model:
    """Create a model that sends requests for ``name`` to ``<base_url>/chat/completions``.

    The bearer token is read on the executors from the environment variable ``token_variable``;
    pass None for an unauthenticated endpoint. Pass ``send`` to replace ``urlopen``.
    """
    url = f"{base_url.rstrip('/')}/chat/completions"
    send_with_timeout = partial(send, timeout=timeout_seconds)
    return Model(name, partial(_connect, url, token_variable, send_with_timeout))


def _connect(url: str, token_variable: str | None, send: Callable) -> Client:
    token = os.environ.get(token_variable, "").strip() if token_variable else None
    if token == "":
        # Fail fast instead of storing a failed analysis for every notebook.
        raise RuntimeError(
            f"The executors have no environment variable {token_variable}."
        )
    return partial(_complete, url, token, send)


def _complete(
    url: str, token: str | None, send: Callable, request: ChatRequest
) -> Completion:
    body = {
        "model": request.model,
        "messages": request.messages,
        "max_tokens": request.max_tokens,
        "temperature": request.temperature,
    }
    http_request = urllib.request.Request(url, json.dumps(body).encode())
    http_request.add_header("Content-Type", "application/json")
    if token:
        http_request.add_unredirected_header("Authorization", f"Bearer {token}")
    try:
        with send(http_request) as response:
            response_body = json.load(response)
    except urllib.error.HTTPError as exc:
        # Keep only the status code: the response body may echo the request and its token.
        retryable = exc.code in _RETRYABLE_STATUSES or exc.code >= 500
        raise CallError(f"HTTP {exc.code}", retryable) from None
    choice = response_body["choices"][0]
    usage = response_body.get("usage") or {}
    token_counts = (usage.get(key) for key in ("prompt_tokens", "completion_tokens"))
    return Completion(
        choice["message"]["content"],
        choice.get("finish_reason"),
        *(count if isinstance(count, int) else None for count in token_counts),
    )
