"""Quality rules, private spans and page extraction against plain Python."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np

from hackney.llm.page_blocks import main_blocks, page_blocks
from hackney.llm.pii_spans import KINDS, base_spans, candidates, find_private_spans, labeler_reliability, mask_private_spans
from hackney.llm.quality_rules import MEASURES, group_limits, judge_quality
from hackney.llm.site_style_tree import main_texts


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(spark):
    draw = random.Random(2)
    texts = [None, "", " \n", "a a a a a a a", "x\n\nx\nx ", "  日本 #|<"]
    texts += ["".join(draw.choice(["a ", "b ", "c\n", "#", "\t", "d\r\n"]) for _ in range(draw.randint(0, 60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, kept int")
    for r in judge_quality(docs).collect():
        counts = _counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (r.base_failed and r.kept)
    assert judge_quality(docs.limit(0)).count() == 0


def test_text_full_of_signs_is_dropped_where_others_have_few(spark):
    plain = "these are some quite ordinary words that make up one more line of text number"
    rows = [(i, f"{plain} {i}", "en", "s") for i in range(100)] + [(100, plain.replace(" ", "&&& "), "en", "s")]
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == {i: i < 100 for i in range(101)}


def _plain_spans(text):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    cards = ((re.sub("[ -]", "", m[0]), m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text))
    found += [("card", m) for digits, m in cards if 13 <= len(digits) <= 19 and luhn(digits)]
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub(r"\D", "", m[0])) <= 15]
    return [(kind, *m.span()) for kind, m in found]


def test_base_spans_equal_plain_patterns():
    draw = random.Random(5)
    parts = ["a", "b", " ", ".", "@", "@", "-", "+", "1", "25", "0", "99", "4111111111111111", "(", ")", "7", ".com", "%"]
    for _ in range(20000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 24)))
        assert [(KINDS[k], a, b) for k, a, b in base_spans(text)] == _plain_spans(text)


def test_secrets_are_found_without_labels_and_versions_are_not(spark):
    draw = random.Random(1)
    # made up for the test: random tokens, an invented address and card
    rows = [(i, f'call with token = "{draw.getrandbits(160):040x}" now, version 2016-01-0{i % 9}') for i in range(40)]
    rows += [(50, "mail a.b@c.de or pay 4111 1111 1111 1111"), (51, None), (52, "")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, spans string")
    spans = {r.doc_id: [s.kind for s in r.spans] for r in find_private_spans(docs).collect()}
    assert spans == {i: ["secret"] for i in range(40)} | {50: ["email", "card"], 51: [], 52: []}
    masked = {r.doc_id: r.text for r in mask_private_spans(docs).collect()}
    assert masked[50] == "mail <email> or pay <card>" and masked[51] is None and masked[52] == ""
    assert find_private_spans(docs.limit(0)).count() == 0


def test_secrets_made_mostly_of_letters_are_found_and_prose_is_not(spark):
    draw = random.Random(3)
    # made up for the test: random access keys and tokens, most with fewer than four digits
    keys = ["AKIA" + "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16)) for _ in range(60)] + ["AKIA" + "QWERTYUIOPASDFGH"]
    tokens = ["ghp_" + "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=36)) for _ in range(60)]
    secrets = [f"{before}{secret} there" for secret in keys + tokens for before in ("we left ", "access_key=", 'the token "')]
    prose = ["the key government secret documentation and a phone conversation", "call representatives about Responsibilities/Telecommunications", "in 2016-2017 about 12345678 people"]
    docs = spark.createDataFrame(list(enumerate(secrets + prose * 500)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in mask_private_spans(docs).collect()}
    assert all("<secret>" in masked[i] and len(masked[i]) < 40 for i in range(len(secrets)))
    assert all(masked[i] == text for i, text in enumerate(prose * 500, len(secrets)))


def test_a_reliable_labeler_overrules_the_majority():
    # made-up votes: the first labeler is always right, the others vote at random
    draw = random.Random(8)
    seen = Counter()
    for _ in range(20_000):
        private = draw.random() < 0.3
        seen[(1 if private else -1, 1 if private else -1, *draw.choices((-1, 0, 1), k=2))] += 1
    patterns = np.array(sorted(seen))
    belief = labeler_reliability(patterns, np.array([seen[tuple(p)] for p in patterns.tolist()], dtype=float))
    assert all((b > 0.5) == (p[0] == 1) for p, b in zip(patterns, belief))
    assert any(p.sum() <= 0 and b > 0.5 for p, b in zip(patterns, belief))


def test_a_secret_covers_the_card_number_in_it(spark):
    token = "04dbebab91abc4111111111111111ec699e1188f962a"  # made up; holds a number that passes as a card's
    docs = spark.createDataFrame([(i, f"api token = {token}x{i % 10} end") for i in range(50)], "doc_id long, text string")
    found = find_private_spans(docs).first()
    assert [s.kind for s in found.spans] == ["card", "secret"]
    assert "4111" not in mask_private_spans(docs).first().text and "962a" not in mask_private_spans(docs).first().text


def test_many_spans_are_compared_in_linear_time():
    text = "4111 1111 1111 1111, Xk29dLq03mWz8Rt5Ybz, " * 20_000
    started = time.process_time()
    assert len(list(candidates(text, base_spans(text)))) == 20_000
    assert time.process_time() - started < 20


def test_limits_do_not_jump_with_the_number_of_documents(spark):
    measures = "lang string, source string, " + ", ".join(f"{m} double" for m in MEASURES)

    def limits(n):
        rows = [("en", "large", *[1.0 + i % 10 / 10] * 4) for i in range(2000)] + [("en", "small", *[3.0 + i % 7 / 10] * 4) for i in range(n)]
        return group_limits(spark.createDataFrame(rows, measures)).where("for_source = 'small'").first()

    before, after = limits(199), limits(200)
    assert all(abs(a - b) < 0.05 for a, b in zip(before[2:], after[2:]))


def test_blocks_of_tag_soup():
    def texts(html):
        return [b.text for b in main_blocks(*page_blocks(html))]

    assert texts('<p>a &amp; b<br>c<p>d<div class="comments"><p>x</div><b>e</b> f') == ["a & b c", "d", "e f"]
    assert texts('<script>"</p>"</script>x<!-- y') == ["x"]
    assert texts('<a title="x > y">k</a> < 3 <') == ["k < 3 <"]
    assert texts("<main><header><h1>T</h1></header><div id=sidebar>q</div><p>z</main>zz") == ["T", "z"]
    assert texts("") == []


def test_a_name_never_removes_the_article():
    def texts(html):
        return [b.text for b in main_blocks(*page_blocks(html))]

    story = "<p>A long story about the harbour.</p>"
    told = ["A long story about the harbour."]
    assert texts(f'<div class="content has-sidebar">{story}<div class=sidebar>Links</div></div><p>Imprint') == [*told, "Imprint"]
    assert texts(f'<article class="post comments-open">{story}</article><p>Imprint') == told
    assert texts(f"<form action=x><nav>Home</nav>{story}<div class=ad>Buy</div></form>") == told
    assert texts(f'<main><article>{story}</article><div id=comments><article class=comment>{"<p>Well said." * 9}</article></div></main>') == told


def test_attributes_are_read_in_order():
    def text(html):
        return "|".join(b.text for b in main_blocks(*page_blocks(html)))

    assert text('<div style="overflow:hidden">shown</div><div hidden>not</div><p HIDDEN="">not</p>') == "shown"
    assert text('<article aria-hidden="false">a</article>') == text("<article data-hidden=0>a</article>") == "a"
    assert text("""<a title="a < b">x</a> <a title='>' href=y>z</a>""") == "x z"
    assert text('<a title="never closed>x</a> 1 <b 2 <i>y</i> <! <a') == "x 1 <b 2 y <! <a"
    article = '<h2 id="search-for-survivors">Search</h2><p>text</p><h2 id="comments-on-the-law">Law</h2><p id="ad-astra">stars</p>'
    assert text(f"<article>{article}</article>") == "Search|text|Law|stars"


def test_long_and_deep_pages_are_read_in_linear_time():
    for part in ("<div>a", "<a =\"<a ='\"'", "<!", "<a<", "<li><ul><div>b", "<p '", "</p"):
        started = time.process_time()
        page_blocks(part * 40_000)
        assert time.process_time() - started < 10, part


def test_two_pages_with_one_article_keep_it(spark):
    article = "".join(f"<p class=t{i}>Paragraph {i} of an article that both pages show.</p>" for i in range(4))
    rows = [(i, "http://c.example/", f"<div>{article}<p class=other>Teaser {i} with other words.</p></div>") for i in range(2)]
    got = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all("Paragraph 3 of an article" in r.text for r in got)


def test_a_sites_template_leaves_its_pages(spark):
    def page(i):
        return f"<body><div class=top><span>Daily News</span></div><div class=t{0}>Story {i} of the day</div><div class=end>All rights reserved</div>"

    rows = [(i, f"http://a.example/{i}", page(i), 1) for i in range(30)]
    rows += [(98, None, None, 1), (99, "http://b.example/", page(7), 1)]  # a page alone on its site shows no template
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, nodes int")).collect()}
    assert got == {i: f"Story {i} of the day" for i in range(30)} | {98: "", 99: "Daily News\nStory 7 of the day\nAll rights reserved"}


def test_a_small_sites_template_leaves_its_pages(spark):
    rows = [(i, f"http://{n}.example/{i}", f"<div class=top>Daily News</div><div class=t>Story {i} of the day</div>") for n in (2, 3, 9) for i in range(10 * n, 11 * n)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i} of the day" for i, _, _ in rows}
