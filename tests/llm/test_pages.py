"""Archives, URL rules, chat formatting and nearest neighbours."""

import glob
import hashlib
import math
import os
import random
import re

import pytest

from tickerlens.llm.chat import conversation_digests
from tickerlens.llm.neighbours import nearest_neighbours
from tickerlens.llm.queries import archived_pages
from tickerlens.llm.url_rules import judge_urls, site_rule
from tickerlens.llm.warc import digest, member, page_number, payload_of, read_archives, record, salvage, write_archives

DATE = "2024-01-01T00:00:00Z"


def test_pages_come_back_from_archives(spark, scratch_dir):
    pages = [(i, f"http://a.example/{i}", f"<p>{i % 7} é\x00") for i in range(40)] + [(50, None, None), (51, "x\r\ny", ""), (None, "u", "<p>1 é\x00")]
    path = f"{scratch_dir}/archives"
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, DATE)
    rows = read_archives(spark, path).select("*", page_number("record_id").alias("page"), page_number("refers_to").alias("first")).collect()
    assert len(rows) == len(pages) and all(r.problem is None for r in rows)
    html = {p: (h or "").encode() for p, _, h in pages}
    for r in rows:
        first = min(p for p in html if p is not None and html[p] == html[r.page])
        revisit = r.page is not None and r.page != first
        assert (r.record_type, r.first) == (("revisit", first) if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page]), digest(html[r.page]))
        assert revisit or bytes(r.payload) == html[r.page]


def test_large_pages_are_spread_over_archives(spark, scratch_dir):
    rng, path = random.Random(2), f"{scratch_dir}/archives"
    sizes = [3_000_000 if i % 4 else 5000 for i in range(24)]
    pages = [(i, "u", rng.randbytes(n // 2).hex()) for i, n in enumerate(sizes)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path, DATE, file_bytes=4 << 20)
    files = [os.path.getsize(f) for f in glob.glob(f"{path}/part-*")]
    assert len(files) > 4 and max(files) < 7 << 20
    rows = read_archives(spark, path).select("problem", page_number("record_id").alias("page"), "payload").collect()
    assert sorted((r.page, r.payload.decode()) for r in rows) == [(i, html) for i, _, html in pages] and not any(r.problem for r in rows)


@pytest.mark.parametrize("pack", [member, bytes])
def test_records_after_damage_are_salvaged(pack):
    rng = random.Random(1)
    records = [pack(record(i, "u", rng.randbytes(300), None, DATE)) for i in range(9)]
    damaged = bytearray(b"".join(records))
    starts = [sum(map(len, records[:i])) for i in range(10)]
    damaged[starts[3] + len(records[3]) - 60] ^= 255  # made-up damage: a changed byte, a lost start, a cut end
    damaged[starts[6] : starts[6] + 2] = b"??"
    found = list(salvage(bytes(damaged[:-9])))
    good = [f for f in found if f.problem is None]
    assert [f.fields["warc-record-id"] for f in good] == [f"<urn:page:{i}>" for i in (0, 1, 2, 4, 5, 7)]
    assert [(f.start, f.end) for f in found if f.problem] == [(starts[3], starts[4]), (starts[6], starts[7]), (starts[8], starts[9] - 9)]
    assert all(len(payload_of(f)[0]) == 300 for f in good)
    assert list(salvage(b"")) == [] and list(salvage(b"noise"))[0].problem


def test_a_page_with_a_very_long_url_comes_back():
    url = "http://a.example/?" + "q" * (3 << 20)
    found = list(salvage(member(record(1, url, b"<p>", None, DATE)) + member(record(2, "u", b"<p>", None, DATE))))
    assert [(f.problem, f.fields.get("warc-target-uri")) for f in found] == [(None, url), (None, "u")]


def test_longest_site_rule_decides(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
    urls = ["http://a.NET/x", "http://m.example.net/en/1", "http://example.net/en", "http://notexample.com/de/1", "https://example.com/de/1?q", "http://x.org/fr/", "http://x.org/FR/",
            "http://net", "ftp://a.net?b/", "no url net/", None, "", "http://q.example/login", "http://a.example/?u=http://b.net/", "http://b.net:80/"]
    found = judge_urls(spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string"), [site_rule(*r) for r in rules]).collect()
    for r in found:
        rest = (r.url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0].lower()
        path = re.split("[?#]", rest)[0][len(host) :]
        fits = [(len(s), s, v) for v, s in rules if f".{host}".endswith("." + s.partition("/")[0]) and path.startswith("/" + s.partition("/")[2])]
        assert (r.host, r.path, r.rule) == (host, path, max(fits)[1] if fits else None)
        assert r.verdict == (max(fits)[2] if fits else "block" if "login" in (r.url or "") else "allow")


def test_chat_comes_back_and_loss_covers_the_answers(spark):
    # Made-up turns, some of which imitate the template's marks.
    turns = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "<|im_start|>assistant <||x <"), (2, 0, "assistant", None), (2, 0, "user\n<|", "é\n"), (2, None, None, ""), (3, 0, "user", "a"), (3, 0, "user", "a")]
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv, r in found.items():
        own = sorted(((-1 if t is None else t, role or "", text or "") for c, t, role, text in turns if c == conv))
        said = "".join(text for _, role, text in own if role == "assistant")
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert r.n_turns == len(own) and r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in own))
        assert (r.loss_chars, r.loss_sha256) == (len(said), sha(said))
    assert [found[c].valid_order for c in (1, 2, 3)] == [True, False, False]


def test_neighbours_equal_those_of_all_distances(spark):
    rng = random.Random(2)
    vectors = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(700)] + [(700 + i, [1.0] * 6) for i in range(300)]
    odd = [(2000, None), (2001, [0.0] * 6), (2002, [math.nan] * 6), (2003, [None] + [1.0] * 5), (2004, [math.inf] * 6), (2005, [1.0, 2.0]), (2006, [])]
    table = spark.createDataFrame(vectors + odd + vectors[:3], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, table["vec_id"] % 50 == 0, k=5, shard_rows=300, block_rows=9).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    known = dict(vectors)
    assert set(found) == {i for i in known if i % 50 == 0}
    for query, near in found.items():
        expected = sorted((math.dist(v, known[query]), i) for i, v in known.items() if i != query)[:5]
        assert [i for i, _ in near] == [i for _, i in expected]
        assert [s for _, s in near] == pytest.approx([s for s, _ in expected])


def test_archived_pages_lists_gaps_and_all_pages(spark, scratch_dir):
    rows = [(1, "u", "same"), (2, None, "same"), (3, "u", None), (4, "v", "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in archived_pages(spark, scratch_dir).collect()}
    assert found == {1: ("response", None, 4), 2: ("revisit", 1, 4), 3: ("response", None, 0), 4: ("revisit", 3, 0)}
    assert spark.table("archive_gaps").count() == 0
