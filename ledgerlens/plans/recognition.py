"""Reports over recogniser responses and scanned documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import documents, ocr
from ledgerlens.sources.tables import read_table


def ocr_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ocr_results")


def scan_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored listing of the scan folder, one row per file with its bytes."""
    return read_table(spark, tables_dir, "invoice_files")


def assemble_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ocr.assemble_texts(ocr_responses(spark, tables_dir))


def ocr_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ocr.status_summary(ocr_responses(spark, tables_dir))


def ocr_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ocr.turnaround(ocr_responses(spark, tables_dir))


def stuck_ocr_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ocr.stuck_operations(ocr_responses(spark, tables_dir))


def recognition_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open recognition requests over time, to size the recogniser and see when it falls behind."""
    return ocr.backlog(ocr_responses(spark, tables_dir))


def latest_recognition_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ocr.latest_recognition(ocr_responses(spark, tables_dir))


def document_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice documents in the scan folder, without stray outputs, hidden or marker files."""
    listed = documents.list_documents(scan_folder(spark, tables_dir))
    return listed.select("path", "length", "modification_time")


def document_binary_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    listed = documents.list_documents(scan_folder(spark, tables_dir))
    return listed.select("path", F.length("content").cast("long").alias("length"), "content")


def document_intake_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.intake_quarantine(scan_folder(spark, tables_dir))


def document_recognition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stand-in UTF-8 recogniser applied to every listed document, in parallel."""
    listed = documents.list_documents(scan_folder(spark, tables_dir))
    return documents.recognise(listed, partitions=spark.sparkContext.defaultParallelism)


def _assembled(alias: str = "") -> str:
    p = f"{alias}pages"
    return f"""CASE WHEN {alias}status = 'succeeded' THEN coalesce(array_to_string(list_transform(
      list_filter(flatten(list_transform(coalesce({p}, []), lambda pg: coalesce(pg.lines, []))),
                  lambda ln: ln IS NOT NULL AND ln.text IS NOT NULL),
      lambda ln: ln.text || chr(10)), ''), '') ELSE '' END"""


ASSEMBLE_TEXT_SQL = f"""
SELECT operation_id, polled_at, any_value(document_path) AS document_path, any_value(status) AS status,
  any_value({_assembled()}) AS text
FROM ocr_results GROUP BY operation_id, polled_at"""

_POLLS = "(SELECT DISTINCT operation_id, polled_at, document_path, status FROM ocr_results)"

OCR_STATUS_SUMMARY_SQL = f"""
SELECT status, count(*) AS polls, count(DISTINCT operation_id) AS operations,
  count(DISTINCT document_path) AS documents
FROM {_POLLS} GROUP BY status"""

OCR_TURNAROUND_SQL = f"""
WITH p AS {_POLLS},
f AS (SELECT operation_id, min(polled_at) AS final_polled_at FROM p
      WHERE status IN ('succeeded', 'failed') GROUP BY 1),
s AS (SELECT f.operation_id, CASE WHEN bool_or(p.status = 'succeeded') THEN 'succeeded' ELSE 'failed' END AS st
      FROM f JOIN p ON p.operation_id = f.operation_id AND p.polled_at = f.final_polled_at
      WHERE p.status IN ('succeeded', 'failed') GROUP BY 1),
a AS (SELECT operation_id, min(polled_at) AS first_polled_at, count(DISTINCT polled_at) AS polls,
      min(document_path) AS document_path FROM p GROUP BY 1)
SELECT a.operation_id, a.document_path, a.first_polled_at, f.final_polled_at, s.st AS final_status,
  CAST(epoch_us(f.final_polled_at) - epoch_us(a.first_polled_at) AS DOUBLE) / 1e6 AS seconds, a.polls
FROM a JOIN f USING (operation_id) JOIN s USING (operation_id)"""

STUCK_OCR_OPERATIONS_SQL = f"""
WITH p AS {_POLLS}
SELECT operation_id, min(document_path) AS document_path, arg_max(status, polled_at) AS last_status,
  max(polled_at) AS last_polled_at, count(DISTINCT polled_at) AS polls
FROM p GROUP BY operation_id
HAVING NOT bool_or(status IN ('succeeded', 'failed'))"""

LATEST_RECOGNITION_PER_DOCUMENT_SQL = f"""
WITH r AS (SELECT DISTINCT document_path, operation_id, polled_at, status, {_assembled()} AS text,
             CASE status WHEN 'succeeded' THEN 2 WHEN 'failed' THEN 1 ELSE 0 END AS rk
           FROM ocr_results),
b AS (SELECT document_path, arg_max(struct_pack(rk := rk, op := operation_id, st := status, tx := text),
                                    (rk, polled_at, operation_id)) AS b,
        count(DISTINCT operation_id) AS requests FROM r GROUP BY 1)
SELECT document_path,
  CASE WHEN b.rk > 0 THEN b.op END AS operation_id,
  CASE WHEN b.rk > 0 THEN b.st END AS final_status,
  CASE WHEN b.rk > 0 THEN b.tx ELSE '' END AS text, requests
FROM b"""

_NAME = "regexp_extract(path, '([^/]*)$', 1)"
_EXT = f"CASE WHEN contains({_NAME}, '.') THEN lower(string_split({_NAME}, '.')[-1]) END"
_IS_DOC = f"""(NOT starts_with({_NAME}, '_') AND NOT starts_with({_NAME}, '.')
  AND coalesce({_EXT} IN ('pdf', 'png', 'jpg', 'jpeg', 'tif', 'tiff'), false))"""

DOCUMENT_LISTING_SQL = f"SELECT path, length, modification_time FROM invoice_files WHERE {_IS_DOC}"

DOCUMENT_BINARY_SCAN_SQL = f"""
SELECT path, CAST(octet_length(content) AS BIGINT) AS length, content FROM invoice_files WHERE {_IS_DOC}"""

DOCUMENT_INTAKE_QUARANTINE_SQL = f"""
SELECT path, length, CASE WHEN NOT {_IS_DOC} THEN 'not a document'
                          WHEN length = 0 THEN 'empty file' ELSE 'unreadable' END AS reason
FROM invoice_files
WHERE NOT {_IS_DOC} OR length = 0 OR try(decode(content)) IS NULL"""

# Stand-in recogniser: valid non-empty UTF-8 succeeds with one page of LF-split lines.
DOCUMENT_RECOGNITION_SQL = f"""
WITH d AS (SELECT path, CASE WHEN length > 0 THEN try(decode(content)) END AS t
           FROM invoice_files WHERE {_IS_DOC}),
s AS (SELECT path, t IS NOT NULL AND t <> '' AS ok,
        list_transform(CASE WHEN ends_with(t, chr(10)) THEN string_split(t, chr(10))[1:-2]
                            ELSE string_split(t, chr(10)) END,
                       lambda l: CASE WHEN ends_with(l, chr(13)) THEN l[1:-2] ELSE l END) AS lines
      FROM d)
SELECT path, CASE WHEN ok THEN 'succeeded' ELSE 'failed' END AS status,
  CASE WHEN ok THEN [{{'lines': list_transform(lines, lambda l: {{'text': l}})}}] ELSE [] END AS pages,
  CASE WHEN ok THEN array_to_string(list_transform(lines, lambda l: l || chr(10)), '') ELSE '' END AS text
FROM s"""

RECOGNITION_BACKLOG_SQL = f"""
WITH r AS (SELECT min(polled_at) AS o, min(polled_at) FILTER (WHERE status IN ('succeeded', 'failed')) AS c
           FROM {_POLLS} GROUP BY operation_id),
t AS (SELECT o AS changed_at FROM r UNION SELECT c FROM r WHERE c IS NOT NULL)
SELECT changed_at, (SELECT count(*) FROM r WHERE o = changed_at) AS opened, (SELECT count(*) FROM r WHERE c = changed_at) AS closed,
  (SELECT count(*) FROM r WHERE o <= changed_at) - (SELECT count(*) FROM r WHERE c <= changed_at) AS open_requests
FROM t"""
