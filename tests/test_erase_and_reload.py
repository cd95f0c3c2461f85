"""Erasing people from published tables, and extract files that are sent again."""

from __future__ import annotations

import os

import pytest

from sql_oracle import rows
from starloom.sources.versions import load_newest_versions, read_newest_versions


def test_a_file_sent_again_replaces_its_rows(spark, tmp_path):
    landing, store = tmp_path / "landing", str(tmp_path / "store")
    (landing / "sub").mkdir(parents=True)

    def send(name, text, at):
        (landing / name).write_text(text)
        os.utime(landing / name, (at, at))

    load = lambda: load_newest_versions(spark, str(landing), ["a", "b"], store)
    stored = lambda: [r[:3] for r in rows(read_newest_versions(spark, ["a", "b"], store))]
    assert stored() == []
    send("one.csv", "a,b\n1,x\n1,x\n2,y\n", 1_000)
    send("sub/two.csv", "b,a\nz,3\n", 1_000)
    assert load() == ["one.csv", "two.csv"] and load() == []
    first = [("1", "x", "one.csv"), ("1", "x", "one.csv"), ("2", "y", "one.csv"), ("3", "z", "two.csv")]
    assert stored() == first
    # The same bytes again change nothing, and are not loaded.
    send("one.csv", "a,b\n1,x\n1,x\n2,y\n", 2_000)
    assert load() == [] and stored() == first
    # A damaged version leaves the one before; its correction replaces it.
    send("one.csv", "a,b\n4,w,extra\n", 3_000)
    with pytest.raises(ValueError, match="one.csv"):
        load()
    assert stored() == first
    send("one.csv", "a,b\n4,w\n", 4_000)
    assert load() == ["one.csv"] and stored() == [("3", "z", "two.csv"), ("4", "w", "one.csv")]
    # A version without records leaves no rows of the file.
    send("one.csv", "a,b\n", 5_000)
    assert load() == ["one.csv"] and stored() == [("3", "z", "two.csv")]
    send("sub/one.csv", "a,b\n", 6_000)
    with pytest.raises(ValueError, match="several files named one.csv"):
        load()
