from __future__ import annotations

import struct
from random import Random

import tiktoken
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_column_by_id,
    sha256,
    make_text_df,
    to_sorted_tuples,
)
from tickwarden.llm.byte_bpe import SPLIT_PATTERN, decode, encode, read_ranks
from tickwarden.llm.queries import BYTE_RANKS_FILE, byte_bpe_round_trip
from tickwarden.llm.tables import get_tokenizer_path


def make_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus, corpus_dir):
    expected = []
    reference_encode = make_reference_encoder(
        read_ranks(get_tokenizer_path(BYTE_RANKS_FILE))
    )
    for doc_id, text in corpus:
        token_ids = reference_encode(text)
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        expected.append(
            (doc_id, len(token_ids), sha256(packed_ids), sha256(text or ""))
        )
    assert to_sorted_tuples(byte_bpe_round_trip(spark, corpus_dir)) == to_sorted_tuples(
        expected
    )


def test_edge_case_splits_match_tiktoken_with_small_broadcast_limit(spark):
    rng = Random(0)
    fragments = [*"'''sstdm   \n\t\r\x1c\x85\u00a0\u30001²Ⅷ.!é語🙂\u0301"]
    fragments += ["re", "ve", "ll", "aa", "the"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3_000)]
    texts += [
        "".join(rng.choices(alphabet, k=200)) for alphabet in ("ab", "the", "=-", "語é")
    ]
    ranks = read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoded_df = encode(make_text_df(spark, texts), ranks, broadcast_words=20)
    assert collect_column_by_id(encoded_df, "token_ids") == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_unknown_ids_decode_to_null(spark):
    cases = [[], [0xC3, 0xA9], [0xC3], [1, 256], [-1], [None], None]
    df = spark.createDataFrame(list(enumerate(cases)), "doc_id long, ids array<int>")
    decoded_df = df.withColumn(
        "bytes", decode(F.col("ids"), {bytes([n]): n for n in range(256)})
    )
    assert collect_column_by_id(decoded_df, "bytes") == [
        b"",
        "é".encode(),
        b"\xc3",
        None,
        None,
        None,
        None,
    ]
