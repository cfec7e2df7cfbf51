"""The text-preparation operators on small rows built here, against brute force or round trips.

All texts, addresses and numbers are made up for the tests.
"""

import collections
import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from simlake.llm import (contamination, exact_dedup, html_text, language, pieces, pseudonyms, quality, simhash,
                         token_files, url_filter)

TEXTS = [None, "", " ", "One two\tthree four", "One  two three four", "one two three four", "x", "x", "日本 é\n🙂",
         "a rather longer text about nothing at all " * 200]
DOCS = "doc_id long, text string, hash string"  # the last column clashes with an inner name


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*((i, x, "h") for i, x in enumerate(TEXTS)), (3, TEXTS[3], None)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_duplicates(docs, empty):
    groups = collections.defaultdict(list)
    for i, text in [*enumerate(TEXTS), (3, TEXTS[3])]:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = sorted((i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == want
    assert exact_dedup.exact_duplicates(empty).count() == 0
    kept = exact_dedup.drop_exact_duplicates(docs.withColumn("_id", F.lit(1)).withColumn("_text", F.lit("t")))
    assert kept.columns == [*docs.columns, "_id", "_text"]
    assert sorted(row.doc_id for row in kept.collect()) == sorted({keep for _, keep, *_ in want})


def test_one_of_equal_rows_stays(spark):
    rows = [(None, "a"), (None, "a"), (None, "b"), (1, "b"), (2, "b"), (2, "c"), (2, "c"), (3, None), (4, "")]
    kept = exact_dedup.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=lambda x: str(x[1])) == [(3, None), (None, "a"), (1, "b"), (2, "c")]


def test_golomb_round_trip():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 500, np.uint64))
    assert (exact_dedup.golomb_decode(len(values), *exact_dedup.golomb_encode(values)) == values).all()


def test_fingerprint_components_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 30, np.uint64)
    values = np.unique(np.concatenate([base, *[base ^ (np.uint64(1) << rng.integers(0, 64, 30, np.uint64))
                                               for _ in range(4)]]))
    root = {int(x): int(x) for x in values}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in itertools.combinations(map(int, values), 2):
        if (a ^ b).bit_count() <= 2:
            root[find(a)] = find(b)
    want = collections.defaultdict(set)
    for x in root:
        want[find(x)].add(x)
    rows = spark.createDataFrame([(int(x),) for x in values.view(np.int64)], "print long")
    got = collections.defaultdict(set)
    for node, top in simhash.components(simhash.fingerprint_links(rows, 2)).collect():
        got[top].add(node % (1 << 64))
    assert {frozenset(x) for x in got.values()} == {frozenset(x) for x in want.values() if len(x) > 1}


def test_near_duplicates_odd_rows(docs, empty):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert got[0].fingerprint == got[2].fingerprint == "0" * 16 and got[2].component_id == 0
    assert got[5].component_id == got[4].component_id == 3
    assert simhash.near_duplicates(empty).count() == 0


def test_quality_keeps_good_text(spark, empty):
    good = [(i, f"plain words number {i} make a quiet sentence", 1) for i in range(60)]
    bad = [(i, f"BUY!!! {i} $$$ NOW!!! $$$ WIN!!!", 0) for i in range(60, 80)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    labels = rows.select("doc_id", "quality")
    kept = {r.doc_id for r in quality.resample(rows.drop("quality"), labels, share=0.75).collect()}
    assert kept == set(range(60))
    assert quality.resample(empty, labels).count() == 0


def test_quality_counts_beside_short_texts():
    def counted(texts):
        rows = pd.DataFrame({"text": texts, "quality": [1.0] * len(texts)})
        return next(quality._count([rows])).set_index("bucket")
    texts = ["abcdefgh", "", None, "x", "ijklmnop", "yz", "qrstuvw", None, "", "x"]
    for batch in (texts, texts[:-1], texts[:-2], texts[::-1], ["", None]):
        want = collections.Counter()
        for text in filter(None, batch):
            want.update(int.from_bytes(text[i:i + 4].encode(), "little") * 2654435761 % (1 << 32) >> 16
                        for i in range(len(text) - 3))
        got = counted(batch)
        assert got["raw"].to_dict() == got["target"].to_dict() == want


def test_leaks_with_other_numbers(spark, docs):
    asked = "Maria has 12 apples and gives 5 apples to Peter. How many apples does Maria have after 3 days?"
    other = "Note: Julia has 40 apples and gives 7 apples to Anton. How many apples does Julia have after 9 days? End."
    mixed = other.replace("does Julia", "does Sabine")  # one name stands for two people: another question
    rows = spark.createDataFrame([(1, asked), (2, other), (3, mixed), (4, None), (5, "apples")], "doc_id long, text string")
    items = spark.createDataFrame([(9, asked), (8, None), (7, "too short")], "item_id long, text string")
    got = {r.doc_id: r for r in contamination.contaminated(rows, items).collect()}
    assert set(got) == {1, 2} and got[1].changed == 0 and got[2].changed > 0
    assert contamination.contaminated(docs, items.limit(0)).count() == 0


ASKED = ("Maria has 12 apples and gives some to Peter before she walks home along the river and sits down in the old "
         "garden behind the house. How many apples are left when Maria comes back?")


def test_leaks_in_other_letter_case(spark):
    rows = spark.createDataFrame([(1, ASKED.upper()), (2, ASKED.lower()), (4, ASKED), (5, "How many apples are left?")],
                                 "doc_id long, text string")
    got = contamination.contaminated(rows, spark.createDataFrame([(9, ASKED)], "item_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(i, 9, 1.0, 0) for i in (1, 2, 4)]


def test_leaks_with_one_of_two_equal_names_changed(spark):
    rows = spark.createDataFrame([(3, ASKED.replace("when Maria", "when Sabine"))], "doc_id long, text string")
    got = contamination.contaminated(rows, spark.createDataFrame([(9, ASKED)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.changed) for r in got] == [(3, 1)]


def test_piece_ids_match_the_library(spark, docs):
    import sentencepiece
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = docs.select("text", pieces.encoded(spark, F.col("text"), model).alias("c")).collect()
    assert all(r.c.ids == library.encode(r.text or "") and r.c.restored for r in rows)
    texts = docs.select("text", pieces.decoded(spark, pieces.encoded(spark, F.col("text"), model)["ids"], model))
    assert all((a or "") == b for a, b in texts.collect())


def test_piece_ids_after_rewriting_rules():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2
    rng = np.random.default_rng(4)
    signs = [*"aeAEﬁ½Ａ①한한 \t\n\u3000\u00a0\u0301\u0308\u0323¨ﾞｶ▁\u200b\0É…", "e\u0301", "  ", " word", "\u1100\u1161\u11a8"]
    for rules in ("nmt_nfkc", "nfkc_cf", "identity"):
        for single in (True, False):
            proto = sentencepiece_model_pb2.ModelProto.FromString(pieces.read_model())
            made = sentencepiece.SentencePieceNormalizer(rule_name=rules, remove_extra_whitespaces=single)
            proto.normalizer_spec.precompiled_charsmap = sentencepiece_model_pb2.ModelProto.FromString(
                made.serialized_model_proto()).normalizer_spec.precompiled_charsmap
            proto.normalizer_spec.remove_extra_whitespaces = single
            model = proto.SerializeToString()
            library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.Transducer(model)
            for _ in range(1500):
                text = "".join(rng.choice(signs, rng.integers(0, 9)))
                assert np.frombuffer(own.encode(text), "<i4").tolist() == library.encode(text), (rules, single, text)


def test_token_files_round_trip(docs, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, at = Tokenizer.from_file(path), 0
    for row in sorted(token_files.token_index(docs.dropDuplicates(["doc_id"]), path, 1).collect()):
        ids = np.array(library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        assert tuple(row)[1:] == (at, len(ids), zlib.crc32(ids))
        at += len(ids)
    assert token_files.token_index(empty, path, 1).count() == 0


def test_token_ids_match_the_library():
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    library, tokens = Tokenizer.from_str(model), token_files.WordTokens(model)
    for text in ("H\u0331 and T\u0308, J\u030c. Done", "E\u0301t\u00c9, a\u0323\u0302 \u212b \u2126", "One, TWO. <|endoftext|>Three",
                 "a<|startoftext|> b", "<|ENDOFTEXT|> in capitals, twice. <|EndOfText|>", "ΟΔΟΣ İI, x"):
        assert tokens.encode_all([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_token_occurrences(spark, docs, scratch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(docs.dropDuplicates(["doc_id"]), path, 1, f"{scratch}/tokens")
    shards, library = spark.read.parquet(f"{scratch}/tokens"), Tokenizer.from_file(path)
    ids = [library.encode(x or "", add_special_tokens=False).ids + [1] for x in TEXTS]
    for token in (1, ids[3][0], 77):
        want = [(i, at) for i, row in enumerate(ids) for at, x in enumerate(row) if x == token]
        assert sorted(map(tuple, token_files.occurrences(shards, token).collect())) == want


@pytest.mark.parametrize("bits", [64, 1 << 18])
def test_wavelet_matrix_lookups(monkeypatch, bits):
    monkeypatch.setattr(token_files, "BLOCK_BITS", bits)
    ids = np.random.default_rng(3).integers(0, 9, 300 if bits > 64 else 320).astype("<u2")
    matrix = token_files.WaveletMatrix.from_bytes(token_files.WaveletMatrix.build(ids, 4).to_bytes())
    assert (matrix.to_ids() == ids).all() and [matrix.access(i) for i in range(len(ids))] == ids.tolist()
    places = np.flatnonzero(ids == 5).tolist()
    assert matrix.count(5, 20, 200) == (ids[20:200] == 5).sum()
    assert [matrix.find(5, i) for i in range(len(places) + 1)] == [*places, None]


def test_languages(docs):
    samples = {"en": language.words("the cat and the dog went to the house with them " * 9),
               "de": language.words("die Katze und der Hund gingen mit ihnen in das Haus " * 9)}
    rows = docs.sparkSession.createDataFrame(
        [("the dog and the cat went to them",), ("der Hund und die Katze gingen in das Haus",), (None,), ("12 !",)], "t string")
    assert [r[0].lang for r in rows.select(language.predicted(F.col("t"), samples)).collect()] == ["en", "de", "und", "und"]


def test_language_dictionaries(spark, empty):
    rows = [(i, f"word{'abc'[i % 3]} {i}", ["en", "de", None][i % 3]) for i in range(30)] + [(30, None, "fr"), (31, "", "fr")]
    samples = language.dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert samples == {"de": b" ".join([b"wordb"] * 10), "en": b" ".join([b"worda"] * 10)}
    assert language.dictionaries(empty.withColumn("lang", F.lit("en"))) == {}


def test_pseudonyms_keep_form_and_links():
    text = "card 4539 1488 0343 6467, call +1 (212) 555-0147, born 1984-02-29, from 10.1.2.3, jo.doe@mail.example"
    new, count = pseudonyms.replace_all(text + " and again 10.1.2.3; order 1234567890123456", b"key")
    shape = re.compile("[0-9]")
    assert count == 6 and shape.sub("0", new[:24]) == "card 0000 0000 0000 0000" and new.endswith("1234567890123456")
    assert not {"6467", "1984-02-29", "10.1.2.3", "jo.doe"} & set(re.split("[ ,;@]", new))
    addresses = re.findall(r"\d+\.\d+\.\d+\.\d+", new)
    assert addresses[0] == addresses[1]
    card = re.sub(" ", "", new[5:24])
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert sorted(pseudonyms.permuted(i, 97, b"k", "f") for i in range(97)) == list(range(97))


def test_pseudonyms_of_further_forms():
    # All values are made up for the test.
    for value, text in [("020 7946 0958", "call {} today"), ("(030) 1234567", "Tel. {}."), ("01 23 45 67 89", "tél : {}"),
                        ("0171-2345678", "{}"), ("hunter", "password: {}"), ("x", 'Password = "{}"'), ("pw", '{{"passwd": "{}"}}'),
                        ("q8Zr-77ab_c1", "api_key: {}"), ("2001:db8::8a2e:370:7334", "from {} at 12:30:45"),
                        ("fe80::1", "({})")]:
        before, after = text.format("|").split("|")
        new, count = pseudonyms.replace_all(text.format(value), b"key")
        found = new.removeprefix(before).removesuffix(after)
        assert count == 1 and new == f"{before}{found}{after}" and (found != value or value == "x"), new
        if ":" not in value:
            shapes = [re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", x))) for x in (found, value)]
            assert shapes[0] == shapes[1]
    one, other = (pseudonyms.replace_all(x, b"key")[0] for x in ("2001:db8::1", "2001:0DB8:0:0::1"))
    assert one == other
    for text in ("at 12:30:45 or 01:02", "std::vector a::b", "09-12-2020 10:30", "0.123 456 789", "the secret: nobody knows",
                 "a token of thanks", "rows 01 02 03", "bypass: x"):
        assert pseudonyms.replace_all(text, b"key") in ((text, 0),), text


def test_pseudonyms_of_long_values():
    for size in (50, 64, 65, 300, 50_000):
        value = ("aB3-xY9_kQ" * (size // 10 + 1))[:size]  # made up for the test
        (new, count), (other, _) = (pseudonyms.replace_all(f"see token={x} here", b"key") for x in (value, "b" + value[1:]))
        form = [re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", x))) for x in (value, new[10:-5])]
        assert count == 1 and form[0] == form[1] and new == pseudonyms.replace_all(f"see token={value} here", b"key")[0]
        for a, b in ((value, new[10:-5]), (new[10:-5], other[10:-5])):  # all parts change, also by one letter
            assert sum(map(str.__eq__, a, b)) < 0.5 * size
    pairs = list(itertools.product(range(3), range(2), range(4)))
    assert len({tuple(pseudonyms._shifted(list(x), [3, 2, 4], b"k", "f")) for x in pairs}) == len(pairs)


def test_pseudonyms_of_numbers_beside_others():
    card, account = "4539 1488 0343 6467", "AT61 1904 3002 3457 3201"  # made-up numbers with valid check digits
    for text in (f"{card} 12/27", f"{card} 123", f"{card.replace(' ', '')} 12/27", f"12 {card}", f"AB12 {card}",
                 f"{card} {card}", "3782 822463 10005 1227", f"{account} BIC", f"{account} BANK 12",
                 f"{account.replace(' ', '')} EUR 5", f"AB12 CDEF {account}"):
        new, count = pseudonyms.replace_all(text, b"key")
        assert count == 1 + (text.count(card) == 2) and not re.search("1488|3457|822463", new), text
        assert len(new) == len(text)
    assert pseudonyms.replace_all(f"{card} 12/27", b"key")[0] == pseudonyms.replace_all(card, b"key")[0] + " 12/27"
    assert pseudonyms.replace_all(f"{account} BIC", b"key")[0] == pseudonyms.replace_all(account, b"key")[0] + " BIC"
    assert pseudonyms.replace_all("1234 5678 9012 3456 12/27", b"key") == ("1234 5678 9012 3456 12/27", 0)


def test_main_text():
    page = """<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div class="cookie-notice">We use
      cookies.</div><article><h1>A &amp; B</h1><p>First  part<br>goes on.<p>Second.<aside>Buy this now.</aside>
      <p>Third.</p><section id="comments"><p>Nice text!</p></section></article><footer>End</footer></body></html>"""
    assert html_text.main_text(page) == "A & B\nFirst part goes on.\nSecond.\nThird."
    assert html_text.main_text(None) == html_text.main_text("") == ""


def test_main_text_in_marked_wrappers():
    text = "<p>A sentence of the story.</p>"
    for name in ("has-sidebar", "with-sidebar", "header-fixed", "sidebar", "page header-fixed"):
        page = f"<body><div class='{name}'><article>{text}<figure><img src=x><figcaption>A view.</figcaption></figure></article></div>"
        assert html_text.main_text(page) == "A sentence of the story.\nA view.", name
    for name in ("has-sidebar", "header-fixed"):
        assert html_text.main_text(f"<div class='{name}'><div class='post-content'>{text}</div></div>") == "A sentence of the story."
    for rest in ("<div class='site-footer'>Firm.</div>", "<div id='comments'><article>Nice!</article></div>",
                 "<aside><article>Other news.</article></aside>"):
        assert html_text.main_text(f"<article>{text}</article>{rest}") == "A sentence of the story.", rest
        assert html_text.main_text(f"<article>{text}{rest}</article>") == "A sentence of the story.", rest


def test_main_text_of_unusual_pages():
    text = "The story goes on for a while here, until it comes to an end."
    for page, want in [
        (f"<form runat=server><div class=menu>Home</div><h1>Title</h1><p>{text}</p></form><form><p>Join us now.</p></form>", f"Title\n{text}"),
        (f"<article data-title='The hidden truth'><p>{text}</p></article>", text),
        (f"<article><p>Start <strong class='notice'>Important:</strong> {text}</p></article>", f"Start Important: {text}"),
        (f"<article><p>{text} One <span class='ad'><span>x</span> buy now</span> two.</p></article>", f"{text} One two."),
        (f"<table><tr><td class='sidebar'><p>{text}</p><td class='menu'>Home</td><td><h1>T</h1><p>{text}</p></td></table>", f"T\n{text}"),
        (f"<div hidden>{text}</div><div style='top:0;display:none'>{text}</div><main>{text}</main>", text),
    ]:
        assert html_text.main_text(page) == want


def test_cut_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(300):
        size = int(rng.integers(2, 8))
        capacities = [tuple(map(int, rng.integers(0, 10, 2))) for _ in range(size)]
        edges = [(*map(int, rng.choice(size, 2, replace=False)), int(rng.integers(0, 6))) for _ in range(10)]

        def cost(side):
            return sum(b if inside else a for (a, b), inside in zip(capacities, side)) + sum(
                c for a, b, c in edges if side[a] != side[b])
        assert cost(html_text.content_side(capacities, edges)) == min(map(cost, itertools.product([0, 1], repeat=size)))


def test_url_verdicts(spark):
    urls = [f"http://{'casino' if i % 4 == 0 else 'news'}-{i}.example.org/a/{i}" for i in range(200)]
    labelled = spark.createDataFrame([(u, "casino" in u) for u in urls], "url string, unwanted boolean")
    mined = url_filter.mined_rules(labelled)
    pages = spark.createDataFrame([(1, "https://casino.example.org/x"), (2, "https://News.example.org/x?y"), (3, None),
                                   (4, "http://casino.shop.com/a"), (5, "no address")], "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judged(pages, mined, [("allow", "com/")]).collect()}
    assert [got[i].verdict for i in range(1, 6)] == ["block", "allow", "allow", "allow", "allow"]
    assert got[4].rule == "com/" and (got[2].host, got[2].path) == ("news.example.org", "/x") and got[3].host == ""


def test_url_rules_need_the_same_pages_at_any_size(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") < 25, "http://casino.org/a").otherwise("http://news.org/a").alias("url"),
                                      (F.col("id") < 25).alias("unwanted"))
    assert [r["items"] for r in url_filter.mined_rules(rows).collect()] == [[["host:casino"]]]


def test_url_rules_match_brute_force(spark):
    rng, names = np.random.default_rng(5), "abcdefg"
    rows = []
    for _ in range(150):
        held = {x for x in names if rng.random() < 0.5}
        held |= {"b"} if "a" in held else set()
        held = held | {"d"} if "c" in held else held - {"d"}  # c and d stand on the same pages
        rows.append((frozenset(held), bool({"a", "e"} <= held or "c" in held and "f" in held or rng.random() < 0.1)))
    rules = []
    for size in range(1, 8):
        for part in map(set, itertools.combinations(names, size)):
            marks = [bad for held, bad in rows if part <= held]
            if sum(marks) >= url_filter.MIN_PAGES and sum(marks) >= url_filter.MIN_CONFIDENCE * len(marks):
                rules.append(part)
    assert {1, 2} <= set(map(len, rules))
    urls = [set(x) for size in range(8) for x in itertools.combinations(names, size)]
    labelled = spark.createDataFrame([("x://1/" + "/".join(held), bad) for held, bad in rows], "url string, unwanted boolean")
    pages = spark.createDataFrame([(i, "x://1/" + "/".join(x)) for i, x in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judged(pages, url_filter.mined_rules(labelled), []).collect()}
    assert got == {i: "block" if any(rule <= x for rule in rules) else "allow" for i, x in enumerate(urls)}


def test_copies_of_a_long_url_are_one_item(spark):
    long = "http://shop.org/" + "-".join(f"word{chr(97 + i)}" for i in range(26))
    labelled = spark.createDataFrame([(long, True)] * 25 + [("http://news.org/a", False)] * 100, "url string, unwanted boolean")
    (rule,) = url_filter.mined_rules(labelled).collect()
    assert len(rule["items"]) == 1 and len(rule["items"][0]) == 27
