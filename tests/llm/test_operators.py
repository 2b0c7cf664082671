"""Text operators against plain versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest

from restwave.llm import passages, personal_data, pieces, quality, repeats, secret_scan, simhash, suffixes, token_counts, toxicity, web_text

DOCUMENT = "doc_id long, text string, lang string, source string, row string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def prose(seed: int, size: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.integers(30)}" for _ in range(size))


@pytest.fixture(scope="module")
def odd_documents(frame):
    """Nulls, empty and long texts, repeated rows, and a column named like one of the operators'."""
    texts = [None, "", " \n", "one", prose(1, 60), prose(1, 60), prose(2, 4000), "In. " * 80, "é" * 150 + "\U0001F600" * 120]
    rows = [(i, t, "en", "s", "x") for i, t in enumerate(texts)]
    return frame([*rows, rows[4], (None, "two", None, None, None)], DOCUMENT)


@pytest.mark.parametrize(
    "find",
    [
        secret_scan.find_secrets,
        personal_data.find_personal_data,
        personal_data.redact,
        simhash.group_near_duplicates,
        repeats.find_repeats,
        lambda d: passages.find_passages(d, d.selectExpr("doc_id item_id", "text").where("doc_id = 4")),
        lambda d: toxicity.score_toxicity(d, d.selectExpr("doc_id", "0 toxic")),
    ],
)
def test_every_row_has_a_result_and_empty_tables_work(odd_documents, find):
    assert find(odd_documents).count() == odd_documents.count()
    assert find(odd_documents.where("false")).count() == 0


def test_filters_keep_all_columns_and_accept_empty_tables(odd_documents):
    items = odd_documents.selectExpr("doc_id item_id", "text").where("doc_id = 4")
    for keep in (quality.keep_good, simhash.one_of_each_group, lambda d: passages.without_passages(d, items)):
        assert keep(odd_documents).columns == odd_documents.columns
        assert keep(odd_documents.where("false")).count() == 0
    left = [r["doc_id"] for r in passages.without_passages(odd_documents, items).collect()]
    assert 4 not in left and 5 not in left and 6 in left
    single = simhash.one_of_each_group(odd_documents).where("doc_id in (4, 5)")
    assert single.count() == 1


def test_weak_secret_parts_count_only_together(frame):
    # Made-up credentials.
    key = "Zx81kQm2Lp90aVb3Nc74TyUo"
    rows = frame([(1, f"user: marie key {key}"), (2, f"nothing but {key}"), (3, "user: marie"), (4, f"user: marie {'a ' * 300}{key}")], "doc_id long, text string")
    linked = {r["doc_id"]: len(r["linked"]) for r in secret_scan.find_secrets(rows).collect()}
    assert linked == {1: 2, 2: 0, 3: 0, 4: 0}


def test_long_secrets_are_linked_on_both_sides(frame):
    # Made-up credentials.
    key = "Zx81kQm2Lp90aVb3Nc74TyUo" * 30
    rows = frame([(1, f"{key} user: marie"), (2, f"user: marie {key}"), (3, f"{key} {'a ' * 101}user: marie")], "doc_id long, text string")
    linked = {r["doc_id"]: len(r["linked"]) for r in secret_scan.find_secrets(rows).collect()}
    assert linked == {1: 2, 2: 2, 3: 0}


def test_personal_data_is_exact_and_replaced(frame):
    # Made-up addresses and numbers; the second card number fails its check digit.
    text = "é a.b@c.de@f.gh 10.0.0.256, 10.0.0.25, 4111 1111 1111 1111, 4111111111111112, +49 (30) 1234567."
    found = personal_data.find_personal_data(frame([(1, text)], "doc_id long, text string")).first()
    got = [(personal_data.KINDS[s["kind"]], text[s["start"] : s["end"]]) for s in found["base"]]
    assert got == [("email", "a.b@c.de"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234567")]
    clean = personal_data.redact(frame([(1, "mail a.b@c.de now")], "doc_id long, text string"), "#").first()["text"]
    assert clean == "mail # now"


def test_national_numbers_and_disguised_addresses_are_replaced(frame):
    # Made-up addresses and numbers.
    personal = ["call (555) 123-4567", "ask jo [at] example [dot] com", "Tel. 030 1234567", "mail jo.b(at)example.org"]
    other = ["order 555-123-4567", "call on 2024-03-05", "version 10.0.19041.1234", "look (at) this", "order no. 12345678"]
    clean = personal_data.redact(frame(list(enumerate(personal + other)), "doc_id long, text string"), "#").orderBy("doc_id")
    assert [r["text"] for r in clean.collect()] == ["call #", "ask #", "Tel. #", "mail #", *other]


def test_near_fingerprints_form_the_components_of_all_pairs(spark):
    rng = np.random.default_rng(4)
    prints = []
    for base in rng.integers(-(1 << 62), 1 << 62, size=25):
        for _ in range(12):
            base = int(base)
            for bit in rng.integers(0, 63, size=rng.integers(1, 6)):
                base ^= 1 << int(bit)
            prints.append(base)
    prints = sorted(set(prints))
    found = simhash.group_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    got = {r["node"]: r["component"] for r in found.collect()}
    leader = {p: p for p in prints}
    for _ in prints:
        before = dict(leader)
        for a in prints:
            for b in prints:
                if bin((a ^ b) & ((1 << 64) - 1)).count("1") <= 3:
                    leader[a] = min(leader[a], leader[b])
        if leader == before:
            break
    assert {p: got.get(p, p) for p in prints} == leader


def test_passages_are_found_wherever_they_stand(frame):
    item = prose(7, 30)
    inside = " ".join(item.upper().split()[5:20])
    documents = frame([(1, f"start {inside} end"), (2, " ".join(item.split()[:9])), (3, "short item here"), (4, prose(8, 50))], "doc_id long, text string")
    items = frame([("a", item), ("b", "Short, ITEM"), ("c", None)], "item_id string, text string")
    found = {r["doc_id"]: (r["n_hit"], r["item_ids"]) for r in passages.find_passages(documents, items).collect()}
    assert found == {1: (15, ["a"]), 2: (0, []), 3: (2, ["b"]), 4: (0, [])}


def test_passages_with_any_two_words_changed_are_near(frame):
    words = prose(7, 10).split()
    pairs = [(i, j) for i in range(10) for j in range(i, 10)]
    # Every other word is common, so that the changed ones are often the rarest.
    texts = [" ".join("changed" if k in pair else w for k, w in enumerate(words)) for pair in pairs] + [" ".join(words[::2])] * 50
    texts.append(" ".join(["new", "new", "new", *words[3:]]))
    found = passages.find_passages(frame(list(enumerate(texts)), "doc_id long, text string"), frame([("a", " ".join(words))], "item_id string, text string"))
    near = {r["doc_id"] for r in found.where("size(near_item_ids) > 0 and n_hit = 0").collect()}
    assert near == set(range(len(pairs)))


def test_robust_outliers_are_rejected_and_the_bulk_is_kept(frame):
    clean = [(i, prose(i, 80 + i), "en", "s", "") for i in range(150)]
    noisy = [(900 + i, re.sub(" ", " #$%& ", prose(i, 90)), "en", "s", "") for i in range(5)]
    repeated = [(990, "the same eight words come again and again " * 6, "en", "s", "")]
    kept = {r["doc_id"] for r in quality.keep_good(frame(clean + noisy + repeated, DOCUMENT)).collect()}
    assert kept == set(range(150))


def test_suffix_order_equals_sorting():
    rng = np.random.default_rng(0)
    for size in range(1, 120):
        codes = np.append(np.tile(rng.integers(1, 4, size), 1 + size % 3), 0)
        expected = sorted(range(len(codes)), key=lambda i: tuple(codes[i:]))
        assert suffixes.suffix_order(codes, 1000).tolist() == expected


def test_repeats_equal_a_search_for_every_string(frame):
    shared = prose(20, 40)
    texts = [prose(21, 30) + shared, shared + prose(22, 20), "x" + shared[7:260] + "y", "In. " * 60, shared, prose(23, 50) * 2]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = text.encode()
        removed = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                removed[at : at + 100] = True
            seen.add(data[at : at + 100])
        rest = bytes(b for b, r in zip(data, removed) if not r)
        expected[i] = (int(removed.sum()), hashlib.sha256(rest).hexdigest())
    found = repeats.find_repeats(frame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_removed"], r["kept_sha256"]) for r in found} == expected


def test_insults_are_recognised_in_altered_spelling():
    # Made-up sentences; the insult is a made-up word.
    clean = [prose(i, 40) for i in range(200)]
    bad = [f"{prose(300 + i, 20)} you {'blorgnix' if i % 2 else 'Blorgnix!'} {prose(400 + i, 20)}" for i in range(40)]
    model = toxicity.fit_toxicity(clean + bad, np.arange(240) >= 200)
    assert (model.score(["a blorgnix", "b l o r g n i x", "blor-gnix"]) >= 0.5).all()
    assert (model.score(["", "alpha beta", prose(999, 50)]) < 0.5).all()


def test_main_text_leaves_out_menus_comments_and_markup():
    page = "<body><nav><a>Home</a></nav><script>x='<p>'</script><article><h1>Title {0}</h1><p>Some  words &amp;<b>more</b><p>{1}</article><footer>Legal</footer>"
    labeller = web_text.fit_labeller([page.format(i, prose(i, 30)) for i in range(60)])
    assert web_text.main_texts(labeller, [page.format(5, "last one"), "", "plain"])[:2] == ["Title 5 Some words &more last one", ""]


ODD_TEXTS = ["", " ", "  a  b ", "it's 's ''s", "<|endoftext|> a<|endoftext|>", "a" * 500, "\U0001F600 é́", "\x1c a", "=" * 50 + " " * 40 + "x", prose(3, 200)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pieces_and_token_counts_equal_the_libraries(frame):
    tokenizers = pytest.importorskip("tokenizers")
    model = pieces.load_model(pieces.model_path(None))
    rows = frame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    encoded = pieces.encode_documents(rows)
    assert {r["doc_id"]: r["piece_ids"] for r in encoded.collect()} == dict(enumerate(model.library.encode(ODD_TEXTS)))
    assert {r["doc_id"]: r["text"] for r in pieces.decode_documents(encoded).collect()} == dict(enumerate(ODD_TEXTS))
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE))
    expected = [len(library.encode(t, add_special_tokens=False).ids) for t in ODD_TEXTS]
    assert [r["n_tokens"] for r in token_counts.count_tokens(rows).orderBy("doc_id").collect()] == expected


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_every_document_of_a_corpus_is_decoded(spark, frame, scratch):
    frame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: r["decoded_sha256"] for r in pieces.encode_corpus(spark, scratch).collect()}
    assert found == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(ODD_TEXTS)}
