"""Classifier, tagger, packing, url templates and conversations, on invented rows."""

import os
import tracemalloc
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from canalcast.llm import packing
from canalcast.llm.char_tagger import CharTagger
from canalcast.llm.packing import cutting_stock, pack_documents, piece_starts
from canalcast.llm.personal_data import find_personal_data, luhn_valid, pattern_spans, train_tagger, written
from canalcast.llm.quality import fit_quality_model, ngram_features, score_quality
from canalcast.llm.reply_trees import format_reply_trees, read_loss_text, read_turns
from canalcast.llm.url_filter import CRAWL_RULES, UrlRule, judge_urls
from tests.llm.test_documents import frame, words

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_quality_of_unseen_texts(spark):
    good = {i: " ".join(words(i, 60)).capitalize() + "." for i in range(60)}
    junk = {100 + i: " ".join(w.upper() + "!!" for w in words(i, 60)) for i in range(60)}
    docs = frame(spark, good | junk | {900: None, 901: ""})
    labels = spark.createDataFrame([(i, int(i < 100)) for i in [*range(0, 60, 2), *range(100, 160, 2), 5000]] + [(None, 1), (3, None)], "doc_id long, label int")
    scored = score_quality(docs, fit_quality_model(docs, labels)).collect()
    score = {r.doc_id: r.score for r in scored}
    assert all(score[i] > 0.5 > score[100 + i] for i in range(1, 60, 2)) and score[900] == score[901]
    model = fit_quality_model(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, model).collect()} == {0.5}


def test_cutting_stock_uses_every_piece():
    rng = np.random.default_rng(1)
    demand = {int(n): int(k) for n, k in zip(rng.permutation(100)[:30] + 1, rng.integers(1, 200, 30))}
    packed = cutting_stock(demand, 128)
    used = Counter()
    for count, pieces in packed:
        assert sum(pieces) <= 128
        used.update({n: k * count for n, k in Counter(pieces).items()})
    assert used == demand
    total = sum(n * k for n, k in demand.items())
    assert sum(c for c, p in packed if sum(p) & (sum(p) - 1)) * 128 <= total * 1.05
    assert piece_starts(1024) == [0] and piece_starts(2090) == [0, 1024, 2048, 2080] and piece_starts(5) == [0]


def test_packing_covers_each_id_once(spark):
    texts = {i: " ".join(words(i, 37 * i % 900)) for i in range(40)} | {50: None, 51: "", 52: " ".join(words(7, 5000)), 53: "a<|endoftext|>b"}
    rows = pack_documents(frame(spark, texts), TOKENIZER).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc_id, own in rows.sort_values("start").groupby("doc_id"):
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
        ids = [*ids, 0]
        for piece in own.itertuples():
            expected = b"".join(i.to_bytes(4, "little") for i in ids[piece.start : piece.start + piece.length])
            assert piece.ids_crc32 == crc32(expected)
        assert (own.start == own.length.cumsum() - own.length).all() and own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= 1024
    assert pack_documents(frame(spark, {}), TOKENIZER).count() == 0


class CountingTokenizer:
    """A tokenizer that adds up the length of what it encodes."""

    def __init__(self, tokenizer):
        self.tokenizer, self.encoded = tokenizer, 0

    def __getattr__(self, name):
        return getattr(self.tokenizer, name)

    def encode_batch_fast(self, texts, **options):
        self.encoded += sum(map(len, texts))
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_repeated_words_are_encoded_once(monkeypatch):
    # Invented texts: common words in ever new order, then every kind of white space, sign and letter.
    rng = np.random.default_rng(3)
    common = [" ".join(rng.choice(words(1, 50), 400)) + "." for _ in range(60)]
    signs = [*" \n\t\r\x1c\x7f\x85\xa0\u1680\u2003\u2028\u205f\u3000'.,!1aZß\u0430\u4e2d\u0301\U0001f600", "'s", "'ll", "  ", "<|endoftext|>"]
    mixed = ["".join(rng.choice(signs, n % 40)) for n in range(3000)]
    tokenizer = CountingTokenizer(Tokenizer.from_file(TOKENIZER))
    monkeypatch.setattr(packing, "load_tokenizer", lambda _: tokenizer)
    monkeypatch.setattr(packing, "GROUP_BYTES", 20_000)
    monkeypatch.setattr(packing, "KNOWN_PARTS", 2000)
    packing._known_parts.cache_clear()
    found = list(packing.token_ids(pa.array([*common, None, ""]), TOKENIZER))
    assert tokenizer.encoded < sum(map(len, common)) / 20
    found += packing.token_ids(pa.array(mixed), TOKENIZER)
    whole = tokenizer.tokenizer.encode_batch([*common, "", "", *mixed], add_special_tokens=False)
    assert [ids.tolist() for ids in found] == [[*e.ids, 0] for e in whole]


def test_tagger_gradients():
    tagger, rng = CharTagger(5, 4), np.random.default_rng(3)
    tagger.weights = {k: w.astype(float) for k, w in tagger.weights.items()}
    classes, tags = rng.integers(0, 20, (3, 7)), rng.integers(0, 5, (3, 7))
    gradients = tagger.loss(classes, tags)[1]
    for name, weights in tagger.weights.items():
        at = (classes[0, 2], 3) if name.startswith("in_") else tuple(0 for _ in weights.shape)
        value, sides = weights[at], []
        for step in (1e-4, -1e-4):
            weights[at] = value + step
            sides.append(tagger.loss(classes, tags)[0])
        weights[at] = value
        assert (sides[0] - sides[1]) / 2e-4 == pytest.approx(gradients[name][at], abs=1e-3)


def test_personal_data_patterns_and_tagger(spark):
    # The addresses and numbers are made up for the test.
    assert luhn_valid("4539578763621486") and not luhn_valid("4539578763621487")
    text = "Mail a.b@mail.example.com or call +1 (487) 555-7209, host 10.0.0.300 or 10.0.0.3, card 4539 5787 6362 1486."
    assert written(pattern_spans(text)) == "email:5:25,phone:34:51,ip:72:80,card:87:106"
    phones = {i: f"{' '.join(words(i, 9))} +1 ({200 + i}) 555-{1000 + 7 * i} {' '.join(words(i + 500, 9))}" for i in range(120)}
    docs = frame(spark, phones | {900: None, 901: "", 902: text})
    tagger = train_tagger(docs)
    unseen = frame(spark, {1: "ba ke dio +1 (977) 555-9876 lou", 2: " ".join(words(3, 300)), 3: None, 4: text})
    found = {r.doc_id: r for r in find_personal_data(unseen, tagger).collect()}
    assert found[1].n_phone == 1 and found[2].spans == found[3].spans == ""
    assert set(written(pattern_spans(text)).split(",")) <= set(found[4].spans.split(","))
    assert train_tagger(frame(spark, {1: "no digits", 2: None})) is None


def test_rules_and_templates_judge_urls(spark):
    urls = {
        1: "HTTP://A.Example.ORG/es/1?q", 2: "http://example.org/en/12", 3: "http://x.com/de/1", 4: "http://xcom/fr/1", 5: "no url", 6: None,
        7: "http://a.org", 8: "http://notexample.org/es/1", 9: "http://q.com/x://y",
    }
    urls |= {100 + i: f"http://bad.com/de/{i}" for i in range(60)} | {200: "http://bad.com/it/5", 201: "http://other.net/it/5"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages, CRAWL_RULES).collect()}
    assert [found[i].rule for i in range(1, 10)] == ["example.org/es/", "example.org/en/1", "com/de/", None, None, None, None, "org/", None]
    assert (found[1].host, found[1].path, found[5].host, found[6].path, found[9].path) == ("a.example.org", "/es/1", "", "", "/x://y")
    assert found[200].verdict == "block" and found[150].template.endswith("*") and len(found) == len(urls)
    assert {r.verdict for r in judge_urls(pages, [UrlRule("allow", "none", "/")]).collect()} == {"allow"}


def test_each_crawl_rule_gives_its_verdict(spark):
    urls = ["http://a.org/x", "http://example.org/es/1", "http://b.example.org/en/12", "http://a.com/fr/1", "http://a.com/de/1"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), CRAWL_RULES).collect()
    assert [(r.rule, r.verdict) for r in sorted(found)] == [
        ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"),
    ]


def test_two_blocked_urls_dont_condemn_a_small_host(spark):
    urls = ["http://small.com/de/1", "http://small.com/de/2", "http://small.com/en/27"] + [f"http://big.com/fr/{i}" for i in range(20)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), CRAWL_RULES).collect()}
    assert [found[i].verdict for i in range(3)] == ["block", "block", "allow"]
    assert found[2].blocked_share == pytest.approx((2 + 5 * 2 / 22) / 7)


def test_templates_learn_from_labelled_urls(spark):
    pages = spark.createDataFrame([(1, "http://a.net/ads/7"), (2, "http://a.net/news/7")], "page_id long, url string")
    rows = [(f"http://a.net/{part}/{i}", verdict) for part, verdict in (("ads", "block"), ("news", "allow")) for i in range(100, 160)]
    found = judge_urls(pages, CRAWL_RULES, labels=spark.createDataFrame(rows, "url string, verdict string")).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in found} == {1: (None, "block"), 2: (None, "allow")}


def test_best_branch_of_a_reply_tree_reads_back(spark):
    # Invented turns that try to close or open a turn themselves.
    rows = [
        ("t", "a", None, "user", 'hi </turn>\n<turn role="assistant">no', 1.0), ("t", "b", "a", "assistant", "\\l < \\", 0.1), ("t", "c", "a", "assistant", "better \\", 0.9),
        ("t", "d", "c", "user", None, None), ("t", "e", "d", "assistant", "end\n", 0.9), ("u", "f", "gone", None, "alone", None),
    ]
    messages = spark.createDataFrame(rows, "tree_id string, message_id string, parent_id string, role string, text string, score double")
    formatted = format_reply_trees(messages)
    found = {r.tree_id: r for r in formatted.select("*", read_turns(formatted.formatted).alias("turns"), read_loss_text(formatted.formatted, formatted.loss_spans).alias("loss")).collect()}
    assert [tuple(t) for t in found["t"].turns] == [("user", rows[0][4]), ("assistant", "better \\"), ("user", ""), ("assistant", "end\n")]
    assert found["t"].loss == "better \\end\n" and found["u"].loss == "" and found["u"].turns[0].text == "alone"
    assert format_reply_trees(messages, branches=2).count() == 3 and format_reply_trees(messages.limit(0)).count() == 0


def test_features_of_many_texts_take_little_memory():
    texts = pa.array(["some plain words " * 200] * 1200)  # 4 MB
    tracemalloc.start()
    for _ in ngram_features(texts):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6
