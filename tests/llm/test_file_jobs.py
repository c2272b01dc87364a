"""Pages, archives, token files and conversations: round trips and hand-made cases."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from sparkcast.llm import chat, pages, tokens, urls, warc
from sparkcast.session import new_subdir


@pytest.fixture(scope="module")
def model():
    return pages.fit(pages.labelled_pages())


@pytest.mark.parametrize(("page", "text"), [
    ("<header><h1>Site</h1></header><main><article><h1>Title</h1><p>One  two\nthree &amp; four five.</p>"
     "<div class=ad>Buy now</div><p>Another <b>bold</b> paragraph<p>unclosed</article><section class='comments'>"
     "<article><p>I like it</p></article></section></main><form><p>mail</p></form><footer>c</footer>",
     "Title\nOne two three & four five.\nAnother bold paragraph\nunclosed"),
    ("<body><div class='cookie-banner'><p>We use cookies</p></div><article><p>Hi there you all.</p></article><script>x='<p>'</script>",
     "Hi there you all."),
    ("", ""), (None, ""), ("<nav><a href='/'>Home</a></nav>", ""), ("<<<p", ""),
])
def test_main_text(model, page, text):
    assert pages.main_text(page, model) == text


def test_messages_give_exact_marginals(model):
    """On a small page, compare with the sum over all ways to label it."""
    from itertools import product
    from math import exp

    nodes, _ = pages.parse("<div class=post><p>some text<p>more text</div><nav><li>x</nav>")
    traits = pages.features(nodes)
    got, _ = model.marginals(nodes, traits)
    total, sums = 0.0, np.zeros((len(nodes), 3))
    for states in product(range(3), repeat=len(nodes)):
        s = sum(model.looks.get(t, [0, 0, 0])[x] for x, ts in zip(states, traits) for t in ts)
        s += sum(model.ties[n.apart][states[n.parent]][x] for n, x in zip(nodes[1:], states[1:]))
        total += exp(s)
        for k, x in enumerate(states):
            sums[k, x] += exp(s)
    assert np.allclose(got, sums / total)


def test_archives_round_trip(spark):
    html = ["<p>ä</p>", "<p>ä</p>", None, "", "x" * 200_000 + "\r\n\r\nWARC/1.1\r\n", "<p>ä</p>"]
    rows = [(i, f"http://a.example/{i} ü" if i else None, h) for i, h in enumerate(html)] + [(None, None, "<p>ä</p>")]
    rows += [(None, None, "<p>ä</p>"), (None, "http://b.example/", "other"), rows[1], rows[4]]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.write_captures(table, new_subdir(spark, "archive"))
    got = defaultdict(list)
    for r in warc.assemble(warc.read_records(files)).collect():
        got[r["metadata"]["fields"].split("\r\n")[0], r["response"]["url"]].append(r)
    assert sum(map(len, got.values())) == len(rows) == 11
    for i, url, h in rows:
        # each of several equal rows takes one of their captures
        r, body = got[f"page-id: {'' if i is None else i}", warc.address_of(url)].pop(), (h or "").encode()
        first = None if i is None else min(j for j, x in enumerate(html) if (x or "") == (h or ""))
        assert r["response"]["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert f"payload-bytes: {len(body)}\r\n" in r["metadata"]["fields"] and r["request"]["fields"].startswith("GET /")
        if first in (i, None):
            assert (r["response"]["record_type"], bytes(r["response"]["payload"])) == ("response", body)
        else:
            assert r["response"]["record_type"] == "revisit"
            assert f"\r\nrefers-to-page-id: {first}\r\n" in r["metadata"]["fields"]
    big = warc.write_captures(table, new_subdir(spark, "archive"), least_revisit_bytes=100)
    assert {r["record_type"] for r in warc.read_records(big, payloads=False).collect()} == {"response", "request", "metadata"}
    assert gzip.decompress(warc.record("metadata", "urn:x", b"a: b")).endswith(b"Content-Length: 4\r\n\r\na: b\r\n\r\n")


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    file = os.path.join(folder, "word_bpe_49k.json")
    texts = ["Hello, hello WORLD... don't!", None, "", "ΟΔΟΣ a\x1cb\xa0c 12,5 é é", "The end. " * 3000, "<|endoftext|> <|ENDOFTEXT|> x,.",
             "end.%%% END'. it's' 'tis x'll'll <|endoftext|>. a<|endoftext|> été. __ a_b_ Z\x00."]
    rows = [(7 * i - 5, t) for i, t in enumerate(texts)] + [(2, "again"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    encoder = Tokenizer.from_file(file)
    want, start = [], 0
    for i, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*encoder.encode(t or "", add_special_tokens=False).ids, 1]
        want.append((i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    for st in (tokens.TokenSettings(words_apart=True, block_ids=1000), tokens.TokenSettings(block_ids=7)):
        files = tokens.write_token_files(docs, file, new_subdir(spark, "ids"), st)
        got = sorted(tokens.read_token_files(files).collect(), key=lambda r: r["start"])
        assert sorted(map(str, want)) == sorted(str((r["doc_id"], r["n_tokens"], r["ids_crc32"])) for r in got)
        assert [r["doc_id"] for r in got] == [i for i, *_ in want]
        for r in got:
            assert r["start"] == start
            start += r["n_tokens"]
        start = 0
    assert tokens.read_token_files(tokens.write_token_files(docs.limit(0), file, new_subdir(spark, "ids"))).isEmpty()


#: Turns made up for these tests, with the template's control strings in them.
TURNS = [(1, 0, "system", "be [INST] kind"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<\\/s></s>\n[/INST]<"),
         (2, 0, None, None), (2, 1, "assistant", ""), (2, 1, "assistant", ""), (2, None, "a\\n\nb", "late"), (3, 5, "assistant", "[" * 9)]


def test_conversations_read_back(spark):
    turns = spark.createDataFrame(TURNS + [(4, i, ("user", "assistant")[i % 2], f"t{i}") for i in range(60)],
                                  "conv_id long, turn long, role string, text string")
    pieces = chat.format_turns(turns, context=4)
    got = {r["conv_id"]: r for r in chat.summarize(pieces).collect()}
    for conv, rows in {c: [r for r in turns.collect() if r["conv_id"] == c] for c in (1, 2, 3, 4)}.items():
        said = "".join(f"{r['role'] or ''}\n{r['text'] or ''}\n" for r in rows)
        learned = "".join(r["text"] for r in rows if r["role"] == "assistant")
        assert got[conv]["n_turns"] == len(rows)
        assert got[conv]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        whole = chat.instruction_template([(r["role"] or "", r["text"] or "") for r in rows])
        assert "".join(r["piece"] for r in pieces.where(f"conv_id = {conv}").orderBy("place").collect()) == whole


def test_templates_that_rewrite_history_are_told(spark):
    def last_only(turns):
        return "".join(f"[{t if i == len(turns) - 1 else len(t)}]" for i, (_, t) in enumerate(turns))

    turns = spark.createDataFrame(TURNS[:3], "conv_id long, turn long, role string, text string")
    got = chat.format_turns(turns, last_only).orderBy("place").collect()
    assert [r["rewritten"] > 0 for r in got] == [False, True, True]
    assert got[2]["loss_from"] == got[2]["loss_to"] == 0


def test_templates_see_long_conversations_from_their_start(spark):
    def shortens_first(turns):
        assert turns[0][0] == "user"
        return "".join(f"[{'...' if i == 0 and len(turns) > 30 else t}]" for i, (_, t) in enumerate(turns))

    # turns made up for this test
    turns = spark.createDataFrame([(1, i, ("user", "assistant")[i % 2], f"t{i}") for i in range(40)],
                                  "conv_id long, turn long, role string, text string")
    got = chat.format_turns(turns, shortens_first).orderBy("place").collect()
    assert [r["place"] for r in got if r["rewritten"]] == [30]


def test_url_rules_and_aliases(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("b.org", "/x", "block")],
                                  "host string, path string, verdict string")
    rows = [(1, "http://A.example.NET/en/1?q"), (2, "http://a.example.net/de"), (3, "https://net/"), (4, None), (5, "mailto:x"),
            (6, "http://free.com/"), (7, "http://alias.com/a"), (8, "http://alias.com/b"), (9, "http://xnet/"), (10, "http://net?x")]
    links = spark.createDataFrame([("http://alias.com/a", "http://b.org/x1"), ("http://alias.com/b", "http://b.org/x2"),
                                   ("http://b.org/x2", "http://example.net/en/")], "a string, b string")
    got = {r["page_id"]: tuple(r)[1:] for r in urls.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string"), rules, links).collect()}
    assert got == {1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("a.example.net", "/de", "net/", "block"),
                   3: ("net", "/", "net/", "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("free.com", "/", None, "allow"), 7: ("alias.com", "/a", None, "block"), 8: ("alias.com", "/b", None, "allow"),
                   9: ("xnet", "/", None, "allow"), 10: ("net", "", None, "allow")}


def test_canonical_links(spark):
    page = '<link href="https://a.com/c" rel="canonical"><meta http-equiv=refresh content="0; url=http://b.com/">'
    df = spark.createDataFrame([("http://a.com/", page), (None, page), ("http://d.com/", None)], "url string, html string")
    assert {tuple(r) for r in urls.canonical_links(df).collect()} == {
        ("http://a.com/", "https://a.com/c"), ("http://a.com/", "http://b.com/")}
