"""Token files: ids as the tokenizer gives them, read back in order."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from surveylake.llm import token_files


@pytest.fixture(scope="module")
def definition():
    return token_files.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], token_files.DEFINITION_FILE))


def test_files_hold_the_ids_of_all_documents_in_order(spark, data_root, definition, tmp_path):
    odd = [(7, None), (3, ""), (-5, "Don't  STOP\n<|endoftext|> é ́x 12中😀"), (9, " "), (9, "twice"), (None, "no id"), (2**40, "long " * 60_000 + "x" * 50_000)]
    documents = spark.createDataFrame([(*r, "kept out") for r in odd], "doc_id long, text string, ids string")
    prose = spark.read.parquet(f"{data_root}/odd/documents.parquet").selectExpr("doc_id + 100", "text", "source")
    documents = documents.union(prose).repartition(7)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents, definition, path)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()

    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    rows = sorted(((r["doc_id"], r["text"]) for r in documents.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r["doc_id"] for r in found] == [r[0] for r in rows]
    want = sorted((str(i), *plain.encode(text or "", add_special_tokens=False).ids, 1) for i, text in rows)
    assert sorted((str(r["doc_id"]), *r["ids"]) for r in found) == want
    lengths = [r["n_tokens"] for r in found]
    assert lengths == [len(r["ids"]) for r in found]
    assert [r["start"] for r in found] == [0, *np.cumsum(lengths[:-1])]
    sums = {(r["start"], r["ids_crc32"]) for r in token_files.with_checksums(token_files.read_token_files(spark, path)).collect()}
    assert sums == {(r["start"], zlib.crc32(np.array(r["ids"], "<u4").tobytes())) for r in found}


def test_a_filter_on_documents_reaches_the_files(spark, definition, tmp_path, capsys):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(spark.range(5000).selectExpr("id * 2 as doc_id", "'some text' as text"), definition, path)
    one = token_files.read_token_files(spark, path).where("doc_id = 4000")
    one.explain()
    assert "EqualTo(doc_id,4000)" in capsys.readouterr().out
    assert [(r["doc_id"], r["start"]) for r in one.collect()] == [(4000, 2000 * 3)]


def test_no_documents(spark, definition, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), definition, path)
    assert token_files.with_checksums(token_files.read_token_files(spark, path)).count() == 0
