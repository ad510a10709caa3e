"""Reference SQL of some reports, for checking them with another engine.

Each ``.sql`` file beside the module that computes a report states it in
plain SQL over the same tables (``airport_messages``, ``airspace_messages``,
``obstacle_messages``, ``api_pages``); the file name is the report's name.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent.parent

#: Reports stated in SQL, and the folder of each file.
FOLDERS = {
    "partition_offset_ranges": "plans",
    "late_messages": "plans",
    "malformed_messages": "plans",
    "name_conflicts": "plans",
    "approx_heavy_names": "plans",
    "infer_feed_schema": "plans",
    "unknown_fields_report": "plans",
    "fetch_completeness": "sources",
    "publish_responses": "sources",
    "poll_window_counts": "streaming",
}
NAMES = tuple(FOLDERS)


def reference_sql(name: str) -> str:
    return (_PACKAGE / FOLDERS[name] / f"{name}.sql").read_text()
