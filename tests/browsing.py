"""Helpers that read a site as a browser would: starting from its index file, without Spark or directory listings."""

import json
from pathlib import Path


def read_site_json(site_dir: Path, path: str) -> dict:
    """Read the JSON object at a path relative to the site root."""
    return json.loads((site_dir / path).read_text(encoding="utf-8"))


def load_site(site_dir: Path, index: dict | None = None) -> tuple[dict, dict]:
    """Return the index (read unless given) and the stations by id, asserting that its totals match the entries."""
    index = index or read_site_json(site_dir, "multi_station_dashboard.json")
    entries = [
        entry
        for path in index["pages"]
        for entry in read_site_json(site_dir, path)["stations"].items()
    ]
    statuses = [entry["status"] for _, entry in entries]
    counts = len(entries), statuses.count("success"), statuses.count("failed")
    assert counts == tuple(
        index[f"{kind}_stations"] for kind in ("total", "successful", "failed")
    )
    assert len(dict(entries)) == len(entries)
    return index, dict(entries)
