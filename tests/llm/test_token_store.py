import io
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from quarterbook.llm.byte_pair import Encoder
from quarterbook.llm.seekable import DamagedFile, FrameReader, pack_frames
from quarterbook.llm.token_store import read_token_store, write_token_store
from quarterbook.llm.vocabularies import BYTE_LEVEL_BPE, resolve_tokenizer_file
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, table
from tests.support import records

FRAGMENTS = [
    *" \n\t\r.,'sa1é  \u0085　\x1c<漢🙂",
    "  ",
    "\n\n",
    "the",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[BYTE_LEVEL_BPE, "word_bpe_49k.json"])
def encoder_and_library(request):
    return Encoder(resolve_tokenizer_file(request.param)), Tokenizer.from_file(
        resolve_tokenizer_file(request.param)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(encoder_and_library, texts):
    encoder, tokenizer = encoder_and_library
    actual = [
        np.frombuffer(token_ids, encoder.id_type).tolist()
        for token_ids in encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_round_trip_in_key_order(spark, chance, tmp_path, no_broadcasts):
    rows = EDGE_CASE_ROWS + [
        (doc_id, generate_text(chance, 30))
        for doc_id in chance.sample(range(-20, 20), 40)
    ]
    write_token_store(
        table(spark, rows, clashing=True), str(tmp_path), frames_per_file=3
    )
    actual = records(read_token_store(spark, str(tmp_path)).orderBy("start"))
    token_ids = [np.frombuffer(row["ids"], "<u4").tolist() for row in actual]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_file(BYTE_LEVEL_BPE))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    doc_ids = [row["doc_id"] for row in actual]
    assert sorted(zip(doc_ids, token_ids), key=str) == sorted(expected, key=str)
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert [row["n_tokens"] for row in actual] == list(map(len, token_ids))
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(map(len, token_ids[:-1])),
    ]

    stream = io.BytesIO(
        b"".join(path.read_bytes() for path in sorted(tmp_path.glob("shards/*")))
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(stream, read_across_frames=True)
        .readall()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token_id for document in token_ids for token_id in document
    ]


def test_reads_only_requested_frames(spark, tmp_path):
    docs_df = table(spark, [(1, "first"), (2, "second"), (3, "third")])
    write_token_store(docs_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(tmp_path))
    # Corrupt the first document's frame and simulate an orphan file from a failed task attempt.
    first_shard = min(tmp_path.glob("shards/*"))
    first_shard.write_bytes(b"????" + first_shard.read_bytes()[4:])
    (tmp_path / "shards" / "0000000-00000-lost.zst").write_bytes(b"half a file")
    assert [
        row.doc_id
        for row in read_token_store(
            spark, str(tmp_path), docs_df.filter("doc_id = 2")
        ).collect()
    ] == [2]
    with pytest.raises(PythonException, match="DamagedFile"):
        read_token_store(spark, str(tmp_path)).collect()


def test_bit_flips_do_not_cause_silent_corruption():
    payloads = [b"short", b"long " * 40]
    original = b"".join(pack_frames(payloads, 1))
    rejected_count = 0
    for offset in range(len(original)):
        corrupted = (
            original[:offset] + bytes([original[offset] ^ 1]) + original[offset + 1 :]
        )
        try:
            assert (
                list(map(FrameReader(pa.BufferReader(corrupted)).read, range(2)))
                == payloads
            )
        except DamagedFile:
            rejected_count += 1
    assert rejected_count > 0.8 * len(original)


def test_empty_table(spark, tmp_path):
    write_token_store(table(spark, []), str(tmp_path))
    assert records(read_token_store(spark, str(tmp_path))) == []
