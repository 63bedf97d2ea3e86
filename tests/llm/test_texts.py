"""Operators that read one text at a time."""

import base64
import bz2
import gzip
import lzma
import os
import random
import re
import zlib
from html.parser import HTMLParser
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F

from ahuflow.llm import bpe, decontaminate, html_text, jobs, language, secret_scan, surrogates, token_shards, toxicity
from ahuflow.llm.tables import table
from ahuflow.session import fresh_dir
from tests.llm.conftest import LONG, ODD


def test_page_layout():
    page = """<title>no</title><h1>Head &amp; all</h1><p>one
      two<br>three<p>four<ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul>
      <table><tr><th>Name<th>Qty<tr><td>apple pie<td>3</table><div style="display: none">no</div><b hidden>no</b>
      <pre>a
  b</pre>1 < 2"""
    assert html_text.visible_text(page) == (
        "Head & all\n\none two\nthree\n\nfour\n\n- a\n- b\n  3. x\n  4. y\n\nName       Qty\napple pie  3\n\na\n  b\n\n1 < 2")


@pytest.mark.parametrize("page,text", [(None, ""), ("", ""), ("<p", ""), ("x<!-- y", "x"), ("</p>a</td>", "a"),
                                       ("<div>" * 50_000 + "deep", "deep"), ("<script>if (a<b) '</p>'</script>z", "z")])
def test_broken_pages(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize("page,text", [
    ("<head><title>T</title><body><p>text", "text"), ("<html><head><meta charset=utf-8><link href=x>\n<p>a<p>b", "a\n\nb"),
    ("<head><style>p {}</style> bare <b>text</b>", "bare text"), ("<head><html><head><title>T</title></head>a", "a"),
    ("<head><template><p>no</p></template><script>no</script></head><body>a", "a"), ("<head>\n<img alt=picture>", "picture")])
def test_head_without_end_tag(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize("page,text", [
    ("<a href=x'>link text</a> it's here", "link text it's here"), ("<a title='a > b' href=\"c>d\">e</a>", "e"), ('<a b="c>d</a>e', "de"),
    ("<p style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</p>", "yes"),
    ("<p style='display:none'>no <b style='display:inline; visibility:visible'>no</b></p>yes", "yes"),
    ("<style>/* .a {} */ .x, p#y { display: none } @media print { b { display: none } }</style>"
     "<i class='w x'>no</i><p id=y>no</p><p id=z>a <b>b</b></p><i class=x style='display:inline'>c</i>", "a b\n\nc")])
def test_what_is_shown(page, text):
    assert html_text.visible_text(page) == text


def test_cells_over_several_rows():
    page = ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td rowspan=9>e<tr><td colspan=2>f"
            "<tbody><tr><td>g<td>h<td>i</table>")
    assert html_text.visible_text(page) == "a  b  c\n   d  e\nf\ng  h  i"


class Words(HTMLParser):
    """The words of a page outside scripts, styles and its head, by the standard library's parser."""

    def __init__(self, page):
        super().__init__()
        self.unseen, self.found = 0, []
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.unseen += tag in ("head", "script", "style", "noscript", "template")

    def handle_endtag(self, tag):
        self.unseen -= tag in ("head", "script", "style", "noscript", "template")

    def handle_data(self, data):
        self.found += [] if self.unseen else data.split()


def test_words_of_pages(spark, sf0001):
    """A page without hidden elements shows exactly the letters that another parser sees."""
    pages = [r.html for r in table(spark, sf0001, "pages").collect()]
    plain = [p for p in pages if p and not re.search(r"hidden|display|visibility|<img|<input|<svg|<iframe", p)]
    assert plain
    for page in plain:
        assert list(filter(str.isalpha, html_text.visible_text(page))) == list(filter(str.isalpha, "".join(Words(page).found)))


def test_pages_table(spark, odd_docs, no_docs):
    pages = html_text.extract(odd_docs, "doc_id", "text")
    assert pages.columns == ["page_id", "text"] and pages.count() == len(ODD)
    assert html_text.extract(no_docs, "doc_id", "text").count() == 0


@pytest.mark.parametrize("numbers", [[], [0], [0, 0, 5], [1000], [*range(0, 5000, 3)], [2**62]])
def test_elias_fano(numbers):
    coded = token_shards.EliasFano.encode(np.array(numbers, np.int64))
    assert coded.numbers().tolist() == numbers
    assert [coded.select(i) for i in range(len(numbers))] == numbers


def test_token_shards_match_library(spark, odd_docs, no_docs, tokenizers):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    path = fresh_dir(spark, "shards")
    token_shards.write(odd_docs, path, file)
    got = token_shards.read(spark, path).orderBy("start").collect()
    library = Tokenizer.from_file(file)
    at = 0
    for row, (i, text, _) in zip(got, sorted(ODD, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens) == (i, at, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        at += len(ids)
    token_shards.write(no_docs, path + "-none", file)
    assert token_shards.read(spark, path + "-none").count() == 0


def test_pieces_equal_whole_texts(tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_shards.PieceEncoder(file.read())
    rng = random.Random(8)
    for words in (["ab", "it's", "\nx", "y\n", "\n\nz", "1,2", "漢字", "\x1cq"], ["a", " ", "\n", "\t", "b.", "\u3000"]):
        texts = [rng.choice(["", " "]).join(rng.choices(words, k=rng.randrange(1, 30))) for _ in range(400)] + ["", " "]
        got = encoder.encode(texts)
        want = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [np.frombuffer(g, encoder.kind).tolist() for g in got] == [w.ids for w in want]


def test_tree_encoding_equals_encoding_at_once(tokenizers, monkeypatch):
    codec = bpe.codec(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    rng = random.Random(5)
    parts = ["don't", "we'll", " ", "  ", "\n", "\n \n", "naïve", "漢字", "🙂", "123", "...", "　", "\x1c", "a" * 50, "'", "\t"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 200))) for _ in range(300)] + ["", "x" * 500, " " * 500]
    whole = [codec.split.encode_ordinary(t) for t in texts]
    monkeypatch.setattr(bpe, "LEAF", 16)
    for text, ids in zip(texts, whole):
        assert codec.encode(text) == ids
        assert codec.decode(ids) == text.encode()


def test_very_long_white_space(tokenizers):
    codec = bpe.codec(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    assert codec.decode(codec.encode("a" + " " * 1_500_000 + "b")) == b"a" + b" " * 1_500_000 + b"b"


def test_bpe_table(odd_docs, no_docs, tokenizers):
    file = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    got = bpe.decode(bpe.encode(odd_docs, file), file).collect()
    assert sorted(bytes(r.decoded) for r in got) == sorted((t or "").encode() for _, t, _ in ODD)
    assert bpe.decode(bpe.encode(no_docs, file), file).count() == 0


# The credentials below are made up for these tests.
KEY = "AKIA" + "Q7" * 8
ASSIGNED = "password=hunter22hunter"


@pytest.mark.parametrize("text,spans", [
    (None, []), ("", []), ("nothing here", []),
    (f"a {KEY} b", [("access", 2, 22)]),
    ("Token: 'abcdef' token=abc", [("assign", 0, 14)]),
    ("token=token:abcdefgh", []),
    ("secret = " + "0f" * 12, [("assign", 0, 33), ("hex", 9, 33)]),
    ("AKIA123", []),
    (f"é {quote(ASSIGNED, safe='')} z", [("assign", 2, 27)]),
    ("x " + "".join(f"\\u{ord(c):04x}" for c in ASSIGNED), [("assign", 2, 140)]),
    ("see " + base64.b64encode(ASSIGNED.encode()).decode() + " now", [("assign", 4, 36)]),
])
def test_secret_spans(text, spans):
    assert secret_scan.secrets(text) == spans


@pytest.mark.parametrize("before", ["", "%E9", "%ff%fe"])
def test_bad_bytes_hide_nothing(before):
    text = before + "".join(f"%{ord(c):02x}" for c in ASSIGNED)
    assert secret_scan.secrets(text) == [("assign", len(before), len(text))]
    units = "\\ud83d" + "".join(f"\\u{ord(c):04x}" for c in ASSIGNED)
    assert secret_scan.secrets(units) == [("assign", 6, len(units))]


@pytest.mark.parametrize("form", ["\\x{:02x}", "\\u{{{:x}}}", "&#{};", "&#x{:x};"])
def test_other_escapes(form):
    text = "".join(form.format(ord(c)) for c in ASSIGNED)
    assert secret_scan.secrets(f"é {text} z") == [("assign", 2, 2 + len(text))]


def test_secrets_under_many_layers():
    packed = gzip.compress(zlib.compress(f"deep {KEY}".encode()))
    for _ in range(3):
        packed = base64.b64encode(packed)
    text = f"q={quote(packed.decode(), safe='')}&r=1"
    assert {kind for kind, _, _ in secret_scan.secrets(text)} >= {"access"}
    assert all(0 <= a < b <= len(text) for _, a, b in secret_scan.secrets(text))


@pytest.mark.parametrize("before,after", [("", ""), ("see ", "\n"), ("the file\n", "\nthanks, all"), ("-----BEGIN CERTIFICATE-----\n", "\n-----END")])
@pytest.mark.parametrize("end", ["\n", "\r\n", "\n    "])
def test_secrets_in_wrapped_base64(before, after, end):
    noise = random.Random(4).randbytes(300).hex(" ")
    for packed in (gzip.compress(f"{noise} {KEY}".encode(), mtime=0), b"x" * 50 + b" " + ASSIGNED.encode() + b" y" * 40):
        wrapped = base64.encodebytes(packed + b"\n" * (1 - len(packed) % 3)).decode().strip().replace("\n", end)
        found = secret_scan.secrets(before + wrapped + after)
        assert {(a, b) for _, a, b in found} >= {(len(before), len(before + wrapped))}


@pytest.mark.parametrize("layer", [
    *(f"{c} {ASSIGNED} and more".encode() for c in "\ufeff\u200d\u00ad\0"), f"für {ASSIGNED}".encode("latin-1"), ASSIGNED.encode("utf-16"),
    ASSIGNED.encode("utf-16-le"), *(pack(b"first member ") + pack(ASSIGNED.encode()) for pack in (gzip.compress, bz2.compress, lzma.compress)),
    gzip.compress(b"\xff\xfe\xfd" * 9) + zlib.compress(ASSIGNED.encode()), gzip.compress(b"first") + b" " + ASSIGNED.encode(),
    gzip.compress(bz2.compress(b"\x80\0" * 99 + ASSIGNED.encode())), b"x^2 " + ASSIGNED.encode()])
def test_no_packed_layer_is_dropped(layer):
    code = base64.b64encode(layer).decode()
    assert secret_scan.secrets(f"a {code} b") == [("assign", 2, 2 + len(code))]


def test_layers_larger_than_a_piece(monkeypatch):
    code = base64.b64encode(gzip.compress(bytes(70 << 20) + ASSIGNED.encode())).decode()
    assert secret_scan.secrets(code) == [("assign", 0, len(code))]
    monkeypatch.setattr(secret_scan, "PIECE", 1 << 14)
    rng = random.Random(6)
    for size in range(0, 1 << 14, 1500):
        inner = base64.encodebytes(gzip.compress(rng.randbytes(5000) + KEY.encode())).decode()
        code = base64.b64encode(gzip.compress(gzip.compress(("word, " * 9000 + "x" * size + "\n" + inner + ", word" * 9000).encode()))).decode()
        assert secret_scan.secrets(code) == [("access", 0, len(code))]


def test_secrets_table(odd_docs, no_docs):
    assert secret_scan.scan(odd_docs).count() == len(ODD) and secret_scan.scan(no_docs).count() == 0


def test_edit_distance_against_table():
    rng = random.Random(2)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randrange(1, n))) for n in (12, 30))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
            row = new
        assert decontaminate.distance_within(decontaminate.letter_masks(item), len(item), text) == min(row)


def test_passages_with_edits(spark, odd_docs, no_docs):
    item = "the quick brown fox jumps over the lazy dog while seven wizards brew a potion of quartz and vodka"
    edited = item.replace("brown", "brwn").replace("seven", "eleven")
    docs = spark.createDataFrame([(1, f"so {item.upper()} it"), (2, "x " * 5000 + edited.replace(" ", "\n ")), (3, item[:60]),
                                  (4, "other text"), (5, None), (1, item)], "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (8, None), (7, "")], "item_id long, text string")
    got = sorted(map(tuple, decontaminate.contaminated(docs, items).collect()))
    assert got == [(1, 9, 0), (1, 9, 0), (2, 9, 3)]
    assert decontaminate.contaminated(odd_docs, items).count() == 0 == decontaminate.contaminated(no_docs, items).count()
    assert decontaminate.contaminated(docs, items.where("false")).count() == 0


def test_phrase_counts_against_search():
    sample, rng = b"the cat sat on the mat and the dog ran", random.Random(3)
    found, column = language.automaton(sample)
    for _ in range(100):
        text = bytes(rng.choices(b"the catsondmrgx", k=rng.randrange(1, 60)))
        got = language.phrases(np.frombuffer(text, np.uint8).reshape(1, -1), np.array([len(text)]), found, column)[0]
        phrases, at = 0, 0
        while at < len(text):
            size = next((n for n in range(len(text) - at, 0, -1) if text[at:at + n] in sample), 1)
            phrases, at = phrases + 1, at + size
        assert got == phrases


def held_out_rows(spark, folder, scores, columns):
    return scores.where("held_out").join(columns, "doc_id").toPandas()


def test_language_accuracy(spark, sf001, odd_docs, no_docs):
    rows = held_out_rows(spark, sf001, jobs.document_languages(spark, sf001), table(spark, sf001, "documents").select("doc_id", "lang"))
    assert (rows.lang == rows.lang_pred).mean() > 0.95
    model = language.fit(odd_docs, lang_col="found")
    got = {(r.doc_id, r.lang_pred) for r in language.predict(odd_docs, model).collect()}
    assert {(2, "und"), (3, "und"), (4, "und")} <= got
    assert {r.lang_pred for r in language.predict(odd_docs, language.fit(no_docs, lang_col="found")).collect()} == {"und"}


def test_toxicity_accuracy(spark, sf001, odd_docs, no_docs):
    rows = held_out_rows(spark, sf001, jobs.toxicity_scores(spark, sf001), table(spark, sf001, "labels"))
    assert (rows.toxic == rows.predicted).mean() > 0.9
    labels = odd_docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    got = toxicity.score(odd_docs, toxicity.fit(odd_docs, labels)).collect()
    assert len(got) == len(ODD) and all(0 <= r.score < 0.5 for r in got)
    assert toxicity.score(no_docs, toxicity.fit(no_docs, labels)).count() == 0


def test_surrogates(spark, odd_docs, no_docs):
    # The persons and numbers are made up for this test.
    text = "Mrs. Ada Stone <ada.7@corp.example> +1 (212) 555-0199 10.1.2.3 4111 1111 1111 1111 Herr Иван Попов."
    docs = spark.createDataFrame([(1, text, 5), (2, "call 212-555-0199, or +1 212 555 0199", 6), (3, "clean 12 text", 7),
                                  (4, None, 8), (1, text, 5)], "doc_id long, text string, surrogate int")
    got = surrogates.pseudonymize(docs, "k")
    assert got.columns == docs.columns
    rows = {r.doc_id: r for r in got.collect()}
    assert got.count() == 5 and rows[3].text == "clean 12 text" and rows[4].text is None and rows[1].surrogate == 5
    new = rows[1].text
    for secret in ("Ada", "Stone", "ada.7", "212", "10.1.2.3", "4111 1111", "Попов"):
        assert secret not in new
    words = new.split()
    assert words[0] == "Mrs." and words[1] in surrogates.GIVEN["latin"]["f"] and words[3].endswith(".example>")
    assert words[-2] in surrogates.GIVEN["cyrillic"]["m"]
    card = "".join(words[-7:-3])
    assert sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(card)) % 10 == 0
    digits = "".join(c for c in " ".join(words[4:7]) if c.isdigit())
    assert "".join(c for c in rows[2].text.split("or")[1] if c.isdigit()) == digits
    assert surrogates.pseudonymize(odd_docs, "k").exceptAll(odd_docs).count() == 0
    assert surrogates.pseudonymize(no_docs, "k").count() == 0


def test_persons_of_a_text(spark):
    # The persons and numbers are made up for this test.
    texts = ["Mr John Smith met Mr Smith. Later Smith left, and J. Smith's dog too.", "Dr. J. Smith and Dr Ada Stone; Mrs Stone, Ada Stone, Smithers.",
             "Mr John Paul Jones came. Jones sat. Mr Smith Mr Stone", "order 0123456789, ISBN 978-0-306-40615-7, ISBN 0306406152 and 650 123 456 units by Ms Lee",
             "Frau Anna von der Tann. TANN Tann"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r.text for r in surrogates.pseudonymize(docs, "k").orderBy("doc_id").collect()]
    given, last = re.fullmatch(r"Mr (\w+) (\w+) met .*", new[0]).groups()
    assert given != "John" and last != "Smith"
    assert new[0] == f"Mr {given} {last} met Mr {last}. Later {last} left, and {given[0]}. {last}'s dog too."
    _, ada, stone = re.fullmatch(r"Dr\. \w\. (\w+) and Dr (\w+) (\w+);.*", new[1]).groups()
    assert ada in surrogates.GIVEN["latin"]["f"] and new[1].endswith(f"; Mrs {stone}, {ada} {stone}, Smithers.")
    assert re.fullmatch(r"Mr \w+ (\w+) came\. \1 sat\. Mr \w+ Mr \w+", new[2]) and not re.search("John|Paul|Jones|Smith|Stone", new[2])
    assert new[3][:-3] in texts[3] or new[3].rsplit(" ", 1)[0] == texts[3].rsplit(" ", 1)[0]
    assert re.fullmatch(r"Frau (\w+) (\w+)\. TANN \2", new[4]) and "Anna" not in new[4]


def test_phone_numbers_of_several_countries(spark):
    # The numbers are made up for this test.
    numbers = ["+44 20 7946 0958", "0044 20 7946 0958", "+44 (0)20 7946 0958", "+33 1 23 45 67 89", "+49 30 1234567", "+351 21 123 4567",
               "020 7946 0958", "(020) 7946 0958", "01 23 45 67 89", "01.23.45.67.89", "030/1234567", "0171 1234567", "912 345 678", "91 234 56 78",
               "612345678", "(212) 555-0199"]
    others = ["01.02.2024 10:30", "0.612345678", "2024-01-02", "1234", "12 345 678", "3.01234567890"]
    docs = spark.createDataFrame([(i, f"call {n}, now") for i, n in enumerate(numbers + others)], "doc_id long, text string")
    new = [r.text[5:-5] for r in surrogates.pseudonymize(docs, "k").orderBy("doc_id").collect()]
    assert new[len(numbers):] == others
    for old, own in zip(numbers, new):
        assert own != old and re.sub(r"\d", "0", own) == re.sub(r"\d", "0", old)
    assert [n[:3] for n in new[:6]] == ["+44", "004", "+44", "+33", "+49", "+35"]
    assert len({re.sub(r"^00|\(0\)|\D", "", n) for n in new[:3]}) == 1


def test_surrogates_never_clash(spark):
    names = spark.range(4000).select(F.lit("name-latin-m").alias("kind"), F.concat(F.lit("p"), "id").alias("value"))
    got = surrogates.assign(names, "k")
    assert got.count() == 4000 == got.select("surrogate").distinct().count()


def test_long_text_is_read_whole():
    model = toxicity.ToxicityModel(-1.0, np.zeros(1 << toxicity.BITS, np.float32))
    model.weights[toxicity.grams("vile!")] = 1
    assert model.score(LONG) < 0.5 < model.score(LONG + "vile!")
