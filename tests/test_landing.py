"""Landing folder listings and ledgers, against reference SQL."""

from __future__ import annotations

import pytest


def test_real_folder_listing(spark, tmp_path):
    from tidewater.sources.files import list_folder
    (tmp_path / "a.csv").write_text("x\n1\n")
    (tmp_path / "b.txt").write_text("junk")
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "c.csv").write_text("x\n")
    names = {r["path"].rsplit("/", 1)[-1] for r in list_folder(spark, str(tmp_path), ".csv").collect()}
    assert names == {"a.csv"}
