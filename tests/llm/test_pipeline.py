"""Tests for the pipeline stages against reference implementations, and for empty or invalid input."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

import corpus_pipeline
from gridframe.llm import queries
from gridframe.llm.tables import staged
from tests.llm.corpus import CONFLICTING_COLUMNS, Document, write_corpus
from tests.llm.test_decontamination import build_reference_matcher
from tests.llm.test_line_dedup import reference_kept_lines
from tests.llm.test_packing import reference_pieces, sequence_lengths
from tests.llm.test_simhash import reference_fingerprint, reference_components
from tests.support import sort_nulls_last, collect_sorted_rows

SPAN_COLUMNS = "base_sha256:string,spans:string"
PIECE_COLUMNS = "piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
EXPECTED_COLUMNS = {
    queries.scan_secrets: f"n_assign:bigint,n_access:bigint,n_hex:bigint,{SPAN_COLUMNS}",
    queries.find_personal_data: f"n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,{SPAN_COLUMNS}",
    queries.score_likelihood: "held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double,bits_per_byte:double",
    queries.judge_quality: "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean,failed_rules:string",
    queries.find_benchmark_overlap: "n_words:bigint,n_hit:bigint,n_items:bigint,"
    "items_sha256:string,contaminated:boolean",
    queries.score_toxicity: "held_out:boolean,score:double,predicted:int,evidence:string",
    queries.dedup_lines: "n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    queries.identify_languages: "held_out:boolean,lang_pred:string,score:double",
    queries.group_near_duplicates: "fingerprint:string,component_id:bigint",
    queries.pack_documents: PIECE_COLUMNS,
    corpus_pipeline.run: PIECE_COLUMNS,
}


@pytest.mark.parametrize("query", EXPECTED_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_corpus, query):
    result_df = query(spark, empty_corpus.folder)
    assert (
        result_df.schema.simpleString()
        == f"struct<doc_id:bigint,{EXPECTED_COLUMNS[query]}>"
    )
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "query", list(EXPECTED_COLUMNS)[:-1], ids=lambda query: query.__name__
)
def test_document_with_invalid_utf8_is_not_dropped(spark, tmp_path, query):
    write_corpus(tmp_path, [Document(1, "")], [(1, "broken")], [(1, 1, 1)])
    docs = pq.read_table(tmp_path / "documents.parquet")
    # The text is intentionally invalid UTF-8.
    text = pa.array([b"broken \xff\xc3 text \xe2\x82 at a@b.example \xf0"]).view(
        pa.string()
    )
    pq.write_table(docs.set_column(1, "text", text), tmp_path / "documents.parquet")
    assert [row.doc_id for row in query(spark, str(tmp_path)).collect()] == [1]


@pytest.fixture(scope="module")
def outputs(spark, corpus):
    """Return the edge-case input DataFrame followed by the output of each stage."""
    dfs = [queries.read_table(spark, corpus.folder, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        dfs.append(staged(stage(spark, dfs[-1], corpus.folder), name))
    return dfs


def test_stages_before_packing_preserve_all_columns(outputs):
    for docs_df in outputs[1:-1]:
        assert docs_df.schema == outputs[0].schema
        assert collect_sorted_rows(docs_df.select(CONFLICTING_COLUMNS).distinct()) == [
            tuple(CONFLICTING_COLUMNS)
        ]
        assert docs_df.filter("n_chars != length(text)").isEmpty()


def test_language_stage_drops_texts_without_letters_and_keeps_sample_documents(outputs):
    before, after = (collect_sorted_rows(df, "doc_id", "text") for df in outputs[:2])
    assert all(regex.search(r"\p{L}", text) for _, text in after)
    assert {row for row in before if row[0] in range(200)} <= set(after) < set(before)


def test_line_dedup_stage_removes_duplicate_lines(outputs):
    before, after = (collect_sorted_rows(df, "doc_id", "text") for df in outputs[1:3])
    expected = [
        (row[0], "\n".join(lines))
        for row, lines in zip(before, reference_kept_lines(before))
    ]
    assert after == sort_nulls_last(expected) != before


def test_near_duplicate_stage_keeps_smallest_id_per_component(outputs):
    before, after = (collect_sorted_rows(df, "doc_id", "text") for df in outputs[2:4])
    root_indices = set(
        reference_components([reference_fingerprint(text) for _, text in before])
    )
    assert after == sort_nulls_last(before[index] for index in root_indices) != before


def test_decontamination_stage_drops_only_contaminated_documents(outputs, corpus):
    before, after = (collect_sorted_rows(df, "doc_id", "text") for df in outputs[3:5])
    find_matches = build_reference_matcher(corpus.benchmark)
    assert after == [row for row in before if not find_matches(row[1])[0]] != before


def test_end_to_end_run_packs_filtered_documents(spark, outputs, corpus):
    packed_df = corpus_pipeline.run(spark, corpus.folder)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(outputs[5])
    pieces = reference_pieces(collect_sorted_rows(outputs[4]))
    assert collect_sorted_rows(
        packed_df.drop("sequence_id", "offset")
    ) == sort_nulls_last(pieces)
    sequence_lengths(packed_df, 1024)
