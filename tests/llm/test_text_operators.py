"""Operators that treat each text by itself, against plain versions of the same rules."""

import collections
import hashlib
import re
import textwrap
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from delayscope.llm import byte_codec, host_quality, license_scan, main_text, packing, token_transducer
from delayscope.llm.tables import tokenizer_file
from tests.llm.rows import odd_documents, prose


def by_id(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def test_token_counts_equal_the_library(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    library, docs = Tokenizer.from_file(path), odd_documents(spark)
    want = []
    for i, text in texts_of(docs):
        n = len(library.encode(text, add_special_tokens=False).ids)
        want.append((i, len(text.encode()), n, n > 1024))
    assert by_id(token_transducer.count_tokens(docs, path)) == sorted(want, key=repr)
    assert token_transducer.count_tokens(docs.limit(0), path).count() == 0


def test_compiled_counts_on_difficult_strings():
    path = tokenizer_file("byte_bpe_50k.json")
    library, machine = Tokenizer.from_file(path), token_transducer.compiled(path)
    parts = ["'s", "'re", "'ll", "'", " ", "  ", "\n", "\t", "a", "ing", "é", "漢", "1", "!", "...", "<|endoftext|>", " ", "😀", "½", "e", "l", "v", "́"]
    pick = np.random.default_rng(5)
    texts = ["".join(pick.choice(parts, pick.integers(0, 20))) for _ in range(3000)]
    assert machine.count(texts).tolist() == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_chunk_maps_compose_to_the_sequential_state():
    symbols = np.random.default_rng(2).integers(0, 8, (37, 16)).astype(np.uint8)
    state, want = 0, []
    for row in symbols:
        want.append(state)
        for symbol in row:
            state = token_transducer._NEXT[state * 16 + symbol]
    assert token_transducer.entry_states(symbols).tolist() == want


def test_encoding_round_trip_equals_tiktoken(spark):
    path, docs = tokenizer_file("byte_bpe_multi_50k.tiktoken"), odd_documents(spark)
    coder: tiktoken.Encoding = byte_codec.encoding(path)
    want = []
    for i, text in texts_of(docs):
        ids = coder.encode_ordinary(text)
        packed = np.array(ids, "<u4").tobytes()
        want.append((i, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
    assert by_id(byte_codec.round_trip_digests(docs, path)) == sorted(want, key=repr)
    back = byte_codec.decode_documents(byte_codec.encode_documents(docs, path), path)
    assert sorted(bytes(r.decoded) for r in back.collect()) == sorted(t.encode() for _, t in texts_of(docs))


def test_long_texts_encode_in_parts_to_the_same_ids():
    coder = byte_codec.encoding(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    text = prose(1, 4000) + "  \n " * 50 + prose(2, 100)
    parts = list(byte_codec.safe_parts(text, 500))
    assert len(parts) > 10 and "".join(parts) == text
    assert byte_codec.encode(coder, text, 500) == coder.encode_ordinary(text)


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count, inside = collections.Counter(windows), set()
    for i, window in enumerate(windows):
        if count[window] > 1:
            inside.update(range(i, i + 5))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_quality_measures_and_verdicts(spark):
    docs = odd_documents(spark)
    got = host_quality.judge_documents(docs)
    want = sorted(((i, *plain_measures(text)) for i, text in texts_of(docs)), key=repr)
    assert by_id(got.select("doc_id", *host_quality.MEASURES)) == want
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in got.collect())
    kept = host_quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(map(repr, kept.select("doc_id").collect())) == sorted(map(repr, got.where("kept").select("doc_id").collect()))
    assert host_quality.judge_documents(docs.limit(0)).count() == 0


def test_a_host_of_junk_takes_its_clean_documents_along(spark):
    clean, junk = [(i, prose(i, 60)) for i in range(40)], [(i, "buy now") for i in range(40, 70)]
    rows = [(i, t, "good") for i, t in clean[:30]] + [(i, t, "bad") for i, t in clean[30:] + junk] + [(99, prose(99, 60), "new")]
    got = host_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in got.where("kept").collect()} == {*range(30), 99}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="ad">Buy this thing today, it is cheap and good.</div>
<div id="cookie-notice"><p>We use cookies to make this site better for all of you.</p></div>
{open}<h1>Rivers &amp; stones</h1><p><b>First</b>   part
of it.<br><p>Short.</p><ul><li>One<li>Two &lt;3</ul><p>{long}</p><form>Name</form><div class="comments"><p>Reader: {long}</p></div>{close}
<aside>More to read</aside><footer>&copy; 2020</footer></body></html>"""


@pytest.mark.parametrize(("start", "end"), [("<article>", "</article>"), ("<main>", "</main>"), ('<div class="story">', "</div>")])
def test_main_text_of_a_page(start, end):
    long = prose(3, 80).replace("<", "")
    text = main_text.main_text(PAGE.format(open=start, close=end, long=long))
    assert text == f"Rivers & stones\nFirst part of it.\nShort.\nOne\nTwo <3\n{long}"


@pytest.mark.parametrize(("start", "end"), [("<article>", "</article>"), ("<main>", "</main>"), ('<div class="story">', "</div>")])
def test_main_text_is_whole_when_the_article_has_parts(start, end):
    lead, body, more = prose(1, 40).replace("<", ""), prose(2, 300).replace("<", ""), prose(3, 60).replace("<", "")
    parts = f"<h1>Title</h1><p>{lead}</p><div class=body><p>{body}</p></div><section><p>{more}</p></section>"
    page = f"<body><nav><a href=/>Home</a></nav>{start}{parts}{end}<footer>2020</footer></body>"
    assert main_text.main_text(page) == f"Title\n{lead}\n{body}\n{more}"


def test_names_of_wrappers_do_not_hide_the_article():
    short, long = prose(1, 50).replace("<", ""), prose(2, 400).replace("<", "")
    parts = f"<h1>Title</h1><p>{long} <span class=ad>Buy</span> end</p><div class=sidebar><p>{short}</p></div>"
    for start, end in [('<div class="content has-sidebar">', "</div>"), ("<form id=page><input>", "</form>"), ("<div id=no-sidebar><article>", "</article></div>"), ("<article><div class=no-sidebar>", "</div></article>")]:
        assert main_text.main_text(f"<body>{start}{parts}{end}</body>") == f"Title\n{long} end"
    comments = f"<div class=comments><article><p>{short}</p></article><p>{long}</p></div>"
    assert main_text.main_text(f"<body><main><article><h1>Title</h1><p>{short} more</p></article>{comments}</main></body>") == f"Title\n{short} more"


def test_reader_comments_go_however_long():
    short, long = prose(1, 50).replace("<", ""), prose(2, 600).replace("<", "")
    comment = f'<article class="comment-body"><h4>Ann</h4><p>{long}</p></article>'
    story = f"<h1>Title</h1><p>{short}</p>"
    for page in [
        f"<article>{story}</article>{comment}",
        f"<article>{story}</article><ol class=commentlist><li>{comment}</li></ol>",
        f"<article>{story}<section id=comments><h2>Replies</h2><p>{long}</p></section></article>",
        f'<div class="post comments-open">{story}<div class="comments-area"><p>{long}</p></div></div>',
    ]:
        assert main_text.main_text(f"<body>{page}</body>") == f"Title\n{short}"


def test_title_and_last_paragraph_beside_the_text():
    long = prose(2, 400).replace("<", "")
    entry = f"<div class=entry><p>{long}</p></div>"
    for page in [
        f"<div><div><a href=/>Home</a></div><div><h1>Title</h1>{entry}<p>The end.</p></div></div>",
        f"<h1><a href=/t>Title</a></h1>{entry}<p>The end.</p>",
        f"<main><h1>Title</h1><article><p>{long}</p><p>The end.</p></article></main>",
    ]:
        assert main_text.main_text(f"<body>{page}</body>") == f"Title\n{long}\nThe end."


def test_cut_off_and_unclosed_markup():
    long = prose(2, 400).replace("<", "")
    for end in ["<a href=\"http://example.org/a", "<!-- ad 7", "</di", "<img alt='a b"]:
        assert main_text.main_text(f"<body><article><h1>Title</h1><p>{long} {end}") == f"Title\n{long}"
    assert main_text.main_text("<p>2 < 3 and 4 <") == "2 < 3 and 4 <"
    menu = "<nav><ul><li><a href=/>Home</a></li><li><a href=/b>About</a></li></ul>"
    for page in [f"{menu}<article><h1>Title</h1><p>{long}</p></article>", f"<div>{menu}</div><h1>Title</h1><p>{long}</p>", f"{menu}<h1>Title</h1><p>{long}</p>"]:
        assert main_text.main_text(f"<body>{page}</body>") == f"Title\n{long}"


def test_main_text_of_odd_pages(spark):
    rows = [(1, "u", None, "x"), (1, "u", None, "x"), (2, None, "", "x"), (None, "u", "<p>cut o", "x"), (4, "u", "<title>only</title>", "x"), (5, "u", "<p>" * 3000 + "deep", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {(r.page_id, r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()}
    assert got == {(1, "", 0), (2, "", 0), (None, "cut o", 5), (4, "", 0), (5, "deep", 4)}
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_packing_keeps_every_token_once(spark):
    path, docs = tokenizer_file("word_bpe_49k.json"), odd_documents(spark)
    library = Tokenizer.from_file(path)
    want = []
    for i, text in texts_of(docs):
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        want += [(i, k, 2048 * k, len(ids[2048 * k :][:2048]), zlib.crc32(np.array(ids[2048 * k :][:2048], "<u4").tobytes())) for k in range(-(-len(ids) // 2048))]
    got = packing.pack_documents(docs, path)
    assert by_id(got.drop("sequence_id", "offset")) == sorted(want, key=repr)
    check_layout(got.collect(), 2048)
    with_ids = packing.token_pieces(docs, path, with_ids=True).where("doc_id = 9").first()
    assert with_ids.ids == [*library.encode("x <|endoftext|> y z", add_special_tokens=False).ids, 0]
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def check_layout(rows, capacity):
    bins = collections.defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for parts in bins.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(bins)


def test_packing_comes_close_to_the_lower_bound(spark):
    sizes = np.random.default_rng(1).integers(20, 1400, 1500).tolist()
    pieces = spark.createDataFrame([(1, n) for n in sizes], "doc_id long, length long")
    n = check_layout(packing.pack_pieces(pieces, block_pieces=500).collect(), 2048)
    assert n <= 1.02 * sum(sizes) / 2048 + 3


def test_crossover_keeps_every_piece():
    packer = packing.Packer(np.random.default_rng(4).integers(100, 900, 200).tolist(), 1000, 7)
    a, b = packer.place([], list(range(200))), packer.place(packer.place([], list(range(100))), list(range(100, 200)))
    child = packer.cross(a, b)
    assert sorted(i for items in child for i in items) == list(range(200))
    assert all(sum(packer.sizes[i] for i in items) <= 1000 for items in child)


def plain_dice(a, b):
    a, b = set(license_scan.template_pairs(a)), set(license_scan.template_pairs(b))
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 0.0


def same_family(text, template):
    """Whether the text has the template's first version number and names the same variant."""
    words = lambda t: " " + " ".join(re.findall("[a-z0-9]+", t.lower())) + " "
    version = re.search(r" [a-z]+( \d+)+ ", words(template))
    variants = lambda t: {v for v in license_scan.VARIANTS if f" {v} " in words(t)}
    return (not version or version[0] in words(text)) and variants(text) == variants(template)


def test_each_license_is_found_under_its_own_name(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as published by\nthe Free Software Foundation; either version {} of the License, or\n(at your option) any later version."
    notices = {
        "GPL-2.0": gnu.format("program", "General", 2),
        "GPL-3.0": gnu.format("program", "General", 3),
        "LGPL-2.1": gnu.format("library", "Lesser General", 2.1),
        "LGPL-3.0": gnu.format("program", "Lesser General", 3),
        "AGPL-3.0": gnu.format("program", "Affero General", 3),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "CC-BY-NC-SA-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    }
    rows = [(name, f"{prose(1, 20)}\n{text}\n{prose(2, 20)}") for name, text in notices.items()]
    rows += [("none", gnu.format("program", "General", 9)), ("none", "Licensed under the Apache License, Version 1.1.")]
    rows += [(f"full {name}", text) for name, text in license_scan.full_licenses()]
    # Made up: another licence of the family with nearly the same words.
    rows += [("none", dict(license_scan.full_licenses())["GPL-3.0"].split("How to Apply These Terms")[0].replace("29 June", "19 November"))]
    got = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {(r.doc_id, r.line, r.license) for r in got if r.doc_id in notices} == {(name, 1, name) for name in notices}
    assert not [r for r in got if r.doc_id == "none"]
    for name, _ in license_scan.full_licenses():
        assert (name, 1.0) in {(r.license, r.dice) for r in got if r.doc_id == f"full {name}"}
    assert {r.license for r in got if r.doc_id == "full GPL-2.0"} == {"GPL-2.0"}


def test_license_windows_against_all_windows(spark):
    """Every stretch of words as long as a template is compared, at every place."""
    pick, templates = np.random.default_rng(8), [(n, license_scan.template_places(t)) for n, t in license_scan.TEMPLATES]
    texts = []
    for _ in range(12):
        notice = re.findall("[a-z0-9]+", license_scan.TEMPLATES[pick.integers(len(templates))][1].lower())
        if len(notice) > 20:
            notice[pick.integers(len(notice))] = "changed"
        texts.append(f"{prose(int(pick.integers(99)), 12)} {' '.join(notice)} {prose(int(pick.integers(99)), 12)}")
    want = []
    for i, text in enumerate(texts):
        places, found = license_scan.template_places(text), []
        words = re.findall("[a-z0-9]+", text.lower())
        for k, (name, template) in enumerate(templates):
            for start in range(len(places) - len(template) + 1):
                window, own = set(places[start : start + len(template)]), set(template)
                dice = 2 * len(window & own) / (len(window) + len(own))
                if dice >= 0.8 and same_family(" ".join(words[start : start + len(template) + 1]), license_scan.TEMPLATES[k][1]):
                    found.append((-dice, -len(template), k, start, name))
        if found:
            want.append((i, min(found)[4], -min(found)[0]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.doc_id, r.license, r.dice) for r in license_scan.find_licenses(docs).collect()]
    assert len(want) > 8 and sorted(got) == want


def test_license_lines_against_all_templates(spark):
    lines = [t for _, t in license_scan.TEMPLATES] + [
        "  *  LICENSED under the Apache License -- Version 2.0 ", "licensed under the moon", "", "All", "rights", prose(1, 50),
        "This work is licensed under the GNU General Public License, version 2.",
        "CC BY-SA 4.0", "CC BY-NC 4.0",
    ]
    docs = spark.createDataFrame([(1, "\n".join(lines), "x"), (1, "\n".join(lines), "x"), (2, None, "x"), (3, "", "x"), (None, "All rights reserved.", "x")], "doc_id long, text string, line string")
    assert plain_dice("CC BY-SA 4.0", "Licensed under CC BY-SA 4.0.") == 0.8  # on the threshold
    assert len(license_scan.anchor_words(["a bb", "c ddd", "e ffff"], license_scan.size_slack(0.8))) == 2
    want = []
    for k, line in enumerate(lines):
        scores = [plain_dice(line, t) if same_family(line, t) else 0 for _, t in license_scan.TEMPLATES]
        if max(scores) >= 0.8:
            want += 2 * [(1, k, license_scan.TEMPLATES[scores.index(max(scores))][0], max(scores))]
    assert by_id(license_scan.find_licenses(docs)) == sorted([*want, (None, 0, "reserved", 1.0)], key=repr)


def test_license_notices_across_and_within_lines(spark):
    full = dict(license_scan.full_licenses())
    permission = next(t for n, t in license_scan.TEMPLATES if n == "MIT" and len(t) > 200)
    wrapped = f"{prose(1, 30)}\n\n" + textwrap.fill(permission, 80) + f"\n{prose(2, 30)}"
    rows = [(1, wrapped), (2, "x\nCopyright 2020 Foo. All rights reserved. " + prose(3, 20)), (3, full["BSD-3-Clause"]), (4, full["GPL-3.0"].replace("\n", " ")), (5, prose(5, 160))]
    rows.append((6, 2 * f"{prose(6, 9)} all rights reserved {prose(7, 9)} "))
    got = by_id(license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [r for r in got if r[0] in (1, 2, 6)] == [(1, 2, "MIT", 1.0), (2, 1, "reserved", 1.0), (6, 0, "reserved", 1.0), (6, 0, "reserved", 1.0)]
    assert (3, 0, "BSD-3-Clause", 1.0) in got and (3, 3, "BSD", 1.0) in got and (4, 0, "GPL-3.0", 1.0) in got
    assert not [r for r in got if r[0] == 5]
