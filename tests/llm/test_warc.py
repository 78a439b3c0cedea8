"""Archives written and read back."""

from __future__ import annotations

import hashlib
import os

from txnwatch.llm import warc


def files(folder: str) -> dict[str, str]:
    return {f: hashlib.sha256(open(os.path.join(folder, f), "rb").read()).hexdigest() for f in os.listdir(folder) if f.endswith(".gz")}


def test_round_trip_revisits_and_repeatable_files(spark, scratch_dir):
    html = [None, "", "same\r\n\r\npage", "é" * 500, "x" * 20_000]
    rows = [(i * 7 % 1000, f"http://h{i % 3}/ a", html[i % 5] if i % 2 else f"own {i}", "?") for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, part string")
    newest: dict[str, int] = {}
    for i, _, text, _ in rows:
        newest[text or ""] = max(newest.get(text or "", -1), i)
    for name, parts in (("a", 3), ("b", 11)):
        listed = warc.write_archives(pages.repartition(parts), f"{scratch_dir}/{name}", file_bytes=2000, range_bytes=60_000)
        assert listed.count() == len(files(f"{scratch_dir}/{name}")) > 5
    assert files(f"{scratch_dir}/a") == files(f"{scratch_dir}/b")
    assert not [f for f in os.listdir(f"{scratch_dir}/a") if f.startswith("_temporary")]
    got = {r.page_id: r for r in warc.read_archives(spark, f"{scratch_dir}/a").collect()}
    assert len(got) == len(rows)
    for i, _, text, _ in rows:
        text = text or ""
        kept = newest[text] == i
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if kept else ("revisit", newest[text]))
        assert got[i].html == (text if kept else None) and got[i].payload_bytes == len(text.encode())


def test_no_pages(spark, scratch_dir):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.write_archives(empty, f"{scratch_dir}/none").count() == 0
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0
