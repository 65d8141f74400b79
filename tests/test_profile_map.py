"""Profile map files: exact texts, and damaged files as empty ones."""

from __future__ import annotations

import json

import pytest

from equiscreen.sources.profile_map import read_profile_map

PROFILES = {"A.DE": {"full_name": 'Quote "x" \\ AG', "description": " two  spaces \n\tand a line "},
            "a.DE": {"full_name": "", "description": None}, "\u00c4.DE": {"description": "\u65e5\u672c \U0001f600"}}


@pytest.mark.parametrize("indent", [None, 2])
def test_texts_come_back_exactly(spark, tmp_path, indent):
    (tmp_path / "map.json").write_text(json.dumps(PROFILES, indent=indent, ensure_ascii=indent is None), encoding="utf-8")
    rows = read_profile_map(spark, str(tmp_path / "map.json")).collect()
    assert {r.ticker: (r.full_name, r.description) for r in rows} == {
        t: (p.get("full_name"), p.get("description")) for t, p in PROFILES.items()} and len(rows) == 3


def test_damaged_and_missing_files_are_empty(spark, tmp_path):
    text = json.dumps(PROFILES)
    for i, damaged in enumerate((text[:-1], text[:len(text) // 2], "", "[1]", "null")):
        (tmp_path / f"{i}.json").write_text(damaged)
        assert read_profile_map(spark, str(tmp_path / f"{i}.json")).count() == 0, damaged
    assert read_profile_map(spark, str(tmp_path / "none.json")).count() == 0
