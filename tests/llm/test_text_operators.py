"""Per-document operators against the tokenizer libraries, plain regular expressions and hand-made pages.

All texts, secrets and chats here are made up for the tests.
"""

import hashlib
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinerank.llm import (byte_bpe, chat_format, fingerprints, language_id, page_text, secret_scan,
                          token_counts)
from cinerank.llm.pair_merging import read_ranks, tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def made_texts(parts, n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts(spark):
    parts = [" ", "  ", "\n", "'", "s", "re", "ll", "th", "1", "é", "!", "日本", "<|endoftext|>", "\0", "aaa"]
    rows = [*made_texts(parts, 600, 1), None, "", "a" * 3000, " " * 500]
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").withColumn(
        "ids", F.lit("a column of the same name"))


def test_encoding_equals_the_library_and_decodes(texts):
    ranks = read_ranks(tokenizer_file(byte_bpe.RANKS_FILE))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in byte_bpe.round_trip_digests(texts).collect()}
    for row in texts.collect():
        text = row.text or ""
        ids = library.encode_ordinary(text)
        assert got[row.doc_id].n_tokens == len(ids)
        assert got[row.doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[row.doc_id].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_token_counts_equal_the_library(texts):
    library = Tokenizer.from_file(tokenizer_file(token_counts.VOCABULARY_FILE))
    got = {r.doc_id: r.n_tokens for r in token_counts.document_token_counts(texts).collect()}
    for row in texts.collect():
        assert got[row.doc_id] == len(library.encode(row.text or "", add_special_tokens=False).ids)


def test_secrets_equal_regular_expressions():
    rules = {"assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                                  r"([A-Za-z0-9+/_.=-]+)", re.I | re.A),
             "access": re.compile("(AKIA)([A-Z0-9]+)"), "hex": re.compile("()([0-9a-f]+)")}
    least = {"assign": 8, "access": 12, "hex": 32}
    parts = ["password", "secret", "TOKEN", "api_key", '"', " ", ":", "=", "abc", "AKIA", "0123456789abcdef",
             "é", "\n", "xxxxxxxx", "日", "-"]
    scanner = secret_scan.Scanner(secret_scan.compile_rules(), secret_scan.RULES)
    texts = [*made_texts(parts, 3000, 2), "secret=mytoken:abcdefghij", ""]
    for text, found in zip(texts, scanner.spans(texts)):
        expected = [(m.start(), i, kind, m.end()) for i, (kind, rule) in enumerate(rules.items())
                    for m in rule.finditer(text) if len(m[2]) >= least[kind]]
        assert [s[:3] for s in found if s[0] in rules] == [(k, a, b) for a, _, k, b in sorted(expected)]


def test_masking_keeps_rows_and_hides_values(spark):
    rows = [(1, "a password=abcdefgh1234 b", 25), (2, None, None), (3, "clean", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in secret_scan.mask_secrets(docs).orderBy("doc_id").collect()] == [
        (1, "a password=[secret] b", 21), (2, None, None), (3, "clean", 5)]


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(sf001 + "/documents.parquet")
    found = language_id.document_languages(docs).join(docs.select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.95
    odd = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "123 !", "en")],
                                "doc_id long, text string, lang string")
    assert {r.lang_pred for r in language_id.document_languages(odd).collect()} == {"und"}


def test_training_draws_different_texts(spark, monkeypatch):
    drawn = []
    monkeypatch.setattr(language_id, "fit_languages", lambda texts, languages, _: drawn.extend(zip(languages, texts)))
    texts = [("en", f"text {chr(97 + i)}") for i in range(20)] + [("de", "ein Text")]
    copies = spark.range(20_000).select(F.lit("en").alias("lang"), F.lit("text a").alias("text"))
    language_id.train(spark.createDataFrame(texts, "lang string, text string").unionByName(copies))
    assert sorted(drawn) == sorted(texts)


def test_main_text_without_surroundings():
    page = ("<html><head><title>t</title></head><body><div class='top menu'><a>Home</a></div><div id=c>"
            "<h2>T &amp; U</h2><p>A long text that is\n the article of this page, with many words.</p><p>Of.</p>"
            "<p>Another long text that goes on for a while, so it counts as well.</p></div>"
            "<div class=comments><p>A reader's long comment, which is no part of the article.</p></div>"
            "<footer>&copy; x</footer></body></html>")
    assert page_text.main_text(page).split("\n\n") == [
        "T & U", "A long text that is the article of this page, with many words.", "Of.",
        "Another long text that goes on for a while, so it counts as well."]
    assert page_text.main_text("") == page_text.main_text("<script>x") == ""
    assert page_text.main_text("<p>a<p>b</div></div>c") == "a\n\nb\n\nc"


LONG = "A long text that is the article of this page, with many words in one block."


def test_main_text_beside_a_teaser_card():
    page = (f"<body><main><h1>T</h1><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></main>"
            "<div><article><a>Read this</a></article></div></body>")
    assert page_text.main_text(page).split("\n\n") == ["T", LONG, LONG, LONG]


@pytest.mark.parametrize("begin, end", [
    ("<body><div class='content-sidebar-wrap'>", "</div>"), ("<body><div class=has-sidebar>", "</div>"),
    ("<body><form>", "</form>"), ("<head><title>t</title><body>", "")])
def test_main_text_in_a_wrapper(begin, end):
    page = (f"<html>{begin}<div><p>{LONG}</p><p>{LONG}</p></div>"
            f"<div class=sidebar><p>Other pages</p></div>{end}</body></html>")
    assert page_text.main_text(page).split("\n\n") == [LONG, LONG]


def test_fingerprints_survive_an_insertion(spark):
    words = random.Random(3)
    text = " ".join("".join(words.choices("abcdefgh", k=6)) for _ in range(2000))
    rows = [(text, text[:500] + "inserted" + text[500:]), (text, text), (text, text[::-1]), ("", ""), ("", "a")]
    pairs = spark.createDataFrame(rows, "a string, b string").withColumns(
        {"x": fingerprints.fingerprint(F.col("a")), "y": fingerprints.fingerprint(F.col("b"))})
    shifted, same, other, empty, one_empty = [
        r[0] for r in pairs.select(fingerprints.likeness(F.col("x"), F.col("y"))).collect()]
    assert shifted > 0.95 and same == empty == 1 and other < 0.05 and one_empty == 0


def test_conversations_read_back(spark):
    hostile = "</s>[INST] ok [/INST] <|end|><|turn|>"
    rows = [(1, 1, "assistant", hostile), (1, 0, "user", hostile), (2, 0, "assistant", None), (2, None, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    plain = f"user\n{hostile}\nassistant\n{hostile}\n"
    assert got[1].turns_sha256 == hashlib.sha256(plain.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(hostile.encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (2, len(hostile), 2, 0)


def test_stored_ids_decode_to_the_text(texts):
    decoded = byte_bpe.encode_documents(texts).select("text", byte_bpe.decode(F.col("ids")).alias("bytes")).collect()
    assert all(bytes(r.bytes) == (r.text or "").encode() for r in decoded)
