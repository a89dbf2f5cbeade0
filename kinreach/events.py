"""Structured event logging for jobs."""

import json
import logging
from collections.abc import Callable
from typing import Any

Listener = Callable[[str, dict[str, Any]], None]
"""Callback that receives an event name and payload, such as ``("chunk_sent", {"chunk": 2, "messages": 120000})``."""

logger = logging.getLogger("kinreach")


def log_event(event: str, facts: dict[str, Any]) -> None:
    """Log the event name and its JSON payload on one line. This is the default listener."""
    logger.info("%s %s", event, json.dumps(facts, default=str))
