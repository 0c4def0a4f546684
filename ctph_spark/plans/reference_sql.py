"""Plain SQL statements of what several jobs return, for checking them.

Each constant is a standalone query over tables registered under their own
names (file_hashes, lookup_requests, source_feeds, index_changes,
file_blobs). They are written for DuckDB and compared with the Spark jobs
in the tests; they are not used by the jobs.
"""

# Characters trimmed from digests and labels: space, tab, CR, LF.
_TRIMMED = "' ' || chr(9) || chr(13) || chr(10)"

# First failing validity rule of a raw digest, or NULL when it is valid.
_DIGEST_ERROR = f"""
CASE
  WHEN digest IS NULL THEN 'null'
  WHEN trim(digest, {_TRIMMED}) = '' THEN 'empty'
  WHEN len(string_split(trim(digest, {_TRIMMED}), ':')) <> 3 THEN 'fields'
  WHEN NOT regexp_full_match(split_part(trim(digest, {_TRIMMED}), ':', 1), '[0-9]{{1,19}}')
    OR TRY_CAST(split_part(trim(digest, {_TRIMMED}), ':', 1) AS HUGEINT) NOT BETWEEN 1 AND 9223372036854775807
    THEN 'block_size'
  WHEN NOT regexp_full_match(split_part(trim(digest, {_TRIMMED}), ':', 2), '[A-Za-z0-9+/]*')
    OR NOT regexp_full_match(split_part(trim(digest, {_TRIMMED}), ':', 3), '[A-Za-z0-9+/]*')
    THEN 'charset'
  WHEN length(split_part(trim(digest, {_TRIMMED}), ':', 2)) > 64
    OR length(split_part(trim(digest, {_TRIMMED}), ':', 3)) > 64
    THEN 'length'
END"""

_DISTINCT_REPORTS = "SELECT DISTINCT ON (obs_id) * FROM file_hashes"

PARSE_DIGESTS_SQL = f"""
WITH r AS ({_DISTINCT_REPORTS}),
e AS (SELECT obs_id, digest AS raw, {_DIGEST_ERROR} AS error FROM r)
SELECT obs_id,
       trim(raw, {_TRIMMED}) AS digest,
       CASE WHEN error IS NULL THEN CAST(split_part(trim(raw, {_TRIMMED}), ':', 1) AS BIGINT) END AS block_size,
       CASE WHEN error IS NULL THEN split_part(trim(raw, {_TRIMMED}), ':', 2) END AS sig,
       CASE WHEN error IS NULL THEN split_part(trim(raw, {_TRIMMED}), ':', 3) END AS double_sig,
       error
FROM e
"""

CLEAN_REPORTS_SQL = f"""
WITH r AS ({_DISTINCT_REPORTS})
SELECT obs_id,
       lower(trim(sha256, {_TRIMMED})) AS sha256,
       CASE WHEN ({_DIGEST_ERROR}) IS NULL THEN trim(digest, {_TRIMMED}) END AS digest,
       {_DIGEST_ERROR} AS digest_error,
       file_size, file_type, feed_id, first_seen, ingested_at,
       lower(trim(verdict, {_TRIMMED})) AS verdict,
       NULLIF(lower(trim(family_tag, {_TRIMMED})), '') AS family_tag
FROM r
"""

BLOCK_SIZE_HISTOGRAM_SQL = f"""
WITH p AS ({PARSE_DIGESTS_SQL}),
c AS (SELECT block_size, count(*) AS n_reports FROM p WHERE error IS NULL GROUP BY block_size)
SELECT block_size, n_reports, n_reports / sum(n_reports) OVER () AS share FROM c
"""

DISTINCT_DIGEST_CATALOG_SQL = f"""
WITH c AS ({CLEAN_REPORTS_SQL})
SELECT digest, count(*) AS n_reports, count(DISTINCT sha256) AS n_files, count(DISTINCT feed_id) AS n_feeds,
       min(first_seen) AS first_seen, max(first_seen) AS last_seen
FROM c WHERE digest IS NOT NULL GROUP BY digest
"""

INVALID_DIGEST_REPORT_SQL = f"""
WITH c AS ({CLEAN_REPORTS_SQL})
SELECT c.feed_id, f.feed_name, c.digest_error, count(*) AS n_reports, min(c.obs_id) AS example_obs_id
FROM c LEFT JOIN source_feeds f ON f.feed_id = c.feed_id
WHERE c.digest_error IS NOT NULL
GROUP BY c.feed_id, f.feed_name, c.digest_error
"""

SHA256_DIGEST_CONFLICTS_SQL = f"""
WITH c AS ({CLEAN_REPORTS_SQL})
SELECT sha256, count(DISTINCT digest) AS n_digests, list_sort(list(DISTINCT digest)) AS digests,
       count(*) AS n_reports
FROM c WHERE sha256 IS NOT NULL AND digest IS NOT NULL
GROUP BY sha256 HAVING count(DISTINCT digest) >= 2
"""

SHARED_DIGEST_FILES_SQL = f"""
WITH c AS ({CLEAN_REPORTS_SQL})
SELECT digest, count(DISTINCT sha256) AS n_files, count(*) AS n_reports
FROM c WHERE digest IS NOT NULL
GROUP BY digest HAVING count(DISTINCT sha256) >= 2
"""

FEED_OVERLAP_SQL = f"""
WITH c AS ({CLEAN_REPORTS_SQL}),
ff AS (SELECT DISTINCT sha256, feed_id FROM c WHERE sha256 IS NOT NULL),
n AS (SELECT feed_id, count(*) AS n_files FROM ff GROUP BY feed_id),
s AS (SELECT a.feed_id AS feed_a, b.feed_id AS feed_b, count(*) AS n_shared
      FROM ff a JOIN ff b ON a.sha256 = b.sha256 AND a.feed_id < b.feed_id GROUP BY 1, 2)
SELECT s.feed_a, s.feed_b, s.n_shared, s.n_shared / (na.n_files + nb.n_files - s.n_shared) AS jaccard
FROM s JOIN n na ON na.feed_id = s.feed_a JOIN n nb ON nb.feed_id = s.feed_b
"""

CHANGE_LOG_VALIDATION_SQL = f"""
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM index_changes),
k AS (SELECT DISTINCT obs_id FROM file_hashes),
p AS (
  SELECT ch.change_id, ch.obs_id, lower(trim(ch.op, {_TRIMMED})) AS op, ch.digest, k.obs_id IS NOT NULL AS known
  FROM ch LEFT JOIN k ON k.obs_id = ch.obs_id
)
SELECT change_id, obs_id,
  CASE
    WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'bad_op'
    WHEN op = 'upsert' AND digest IS NULL THEN 'missing_digest'
    WHEN op = 'upsert' AND ({_DIGEST_ERROR}) IS NOT NULL THEN 'invalid_digest'
    WHEN NOT known THEN 'unknown_report'
  END AS problem
FROM p
WHERE (op IS NULL OR op NOT IN ('upsert', 'delete'))
   OR (op = 'upsert' AND ({_DIGEST_ERROR}) IS NOT NULL)
   OR NOT known
"""

BLOB_DUPLICATE_CONTENT_SQL = """
WITH b AS (SELECT blob_id, received_at, content, sha256(content) AS sha256 FROM file_blobs WHERE content IS NOT NULL)
SELECT sha256, count(*) AS n_blobs, arg_min(blob_id, (received_at, blob_id)) AS first_blob_id,
       list_sort(list(blob_id)) AS blob_ids, CAST(octet_length(first(content)) AS BIGINT) AS size_bytes
FROM b GROUP BY sha256 HAVING count(*) >= 2
"""

ALL_PAIRS_SQL = f"""
WITH r AS ({_DISTINCT_REPORTS}),
v AS (SELECT trim(digest, {_TRIMMED}) AS d FROM r WHERE ({_DIGEST_ERROR}) IS NULL),
p AS (SELECT d FROM v GROUP BY d ORDER BY count(*) DESC, d LIMIT 1)
SELECT v.d AS corpus_digest, p.d AS probe_digest FROM v, p WHERE v.d <> p.d
"""

SCAN_DIGESTS_SQL = """
SELECT obs_id, sha256, digest, file_size, file_type, feed_id, first_seen, ingested_at, verdict, family_tag
FROM file_hashes
"""

# A character is dropped when it ends a run of four equal characters.
_COLLAPSE = """array_to_string(list_filter(string_split({s}, ''),
    lambda c, i: i < 4 OR NOT (c = string_split({s}, '')[i - 1] AND c = string_split({s}, '')[i - 2]
                            AND c = string_split({s}, '')[i - 3])), '')"""

NORMALIZE_DIGESTS_SQL = f"""
WITH p AS ({PARSE_DIGESTS_SQL})
SELECT obs_id, digest, block_size,
       {_COLLAPSE.format(s="sig")} AS sig_norm,
       {_COLLAPSE.format(s="double_sig")} AS double_sig_norm
FROM p WHERE error IS NULL
"""

# Every 7-character window of a signature in position order.
_WINDOWS = "list_transform(range(greatest(length({s}) - 6, 0)), lambda i: substr({s}, i + 1, 7))"

BUILD_TEXT_INDEX_SQL = f"""
WITH r AS ({_DISTINCT_REPORTS}),
v AS (SELECT * REPLACE (trim(digest, {_TRIMMED}) AS digest) FROM r WHERE ({_DIGEST_ERROR}) IS NULL)
SELECT obs_id, sha256, digest, file_size, file_type, feed_id, first_seen, ingested_at, verdict, family_tag,
       CAST(split_part(digest, ':', 1) AS BIGINT) AS block_size,
       split_part(digest, ':', 2) AS sig,
       split_part(digest, ':', 3) AS double_sig,
       {_WINDOWS.format(s="split_part(digest, ':', 2)")} AS grams,
       {_WINDOWS.format(s="split_part(digest, ':', 3)")} AS double_grams
FROM v
"""

# Base64 alphabet: a character's 6-bit value is its position here minus one.
_B64 = "'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/'"


def _window_code(col: str) -> str:
    """42-bit big-endian code of the window of ``col`` starting at 0-based ``i``."""
    terms = [f"((instr({_B64}, substr({col}, i + {k + 1}, 1)) - 1) << {6 * (6 - k)})" for k in range(7)]
    return "(" + " + ".join(terms) + ")"


def _gram_of(col: str) -> str:
    """The 40-bit little-endian gram of each window: the code's top 40 bits, bytes reversed."""
    top = f"({_window_code(col)} >> 2)"
    parts = [f"(((({top}) >> {8 * (4 - b)}) & 255) << {8 * b})" for b in range(5)]
    return " | ".join(parts)


def _grams(col: str) -> str:
    return (
        f"list_sort(list_distinct(list_transform(range(greatest(length({col}) - 6, 0)), "
        f"lambda i: CAST({_gram_of(col)} AS BIGINT))))"
    )


BUILD_INDEX_SQL = f"""
WITH n AS ({NORMALIZE_DIGESTS_SQL})
SELECT obs_id, digest, block_size, {_grams("sig_norm")} AS grams, {_grams("double_sig_norm")} AS double_grams
FROM n
"""

_DIGEST_INDEX = f"SELECT DISTINCT digest, block_size, grams, double_grams FROM ({BUILD_INDEX_SQL})"

EXPLODE_INDEX_SQL = f"""
WITH d AS ({_DIGEST_INDEX})
SELECT digest, 1 AS part, block_size AS scale, unnest(grams) AS gram FROM d
UNION ALL
SELECT digest, 2 AS part,
       CASE WHEN block_size <= 4611686018427387903 THEN block_size * 2 END AS scale,
       unnest(double_grams) AS gram
FROM d
"""

INDEX_STATISTICS_SQL = f"""
WITH b AS ({BUILD_INDEX_SQL}),
per_digest AS (
  SELECT digest, block_size, count(*) AS n_reports, any_value(len(grams)) AS ng, any_value(len(double_grams)) AS nd
  FROM b GROUP BY digest, block_size
)
SELECT block_size, sum(n_reports) AS n_reports, count(*) AS n_digests,
       sum(CASE WHEN ng = 0 AND nd = 0 THEN 1 ELSE 0 END) AS n_gramless,
       sum(ng) AS n_sig_postings, sum(nd) AS n_double_postings, max(n_reports) AS max_reports_per_digest
FROM per_digest GROUP BY block_size
"""

GRAM_SKEW_PROFILE_SQL = f"""
WITH p AS ({EXPLODE_INDEX_SQL}),
k AS (SELECT scale, gram, count(DISTINCT digest) AS n_digests FROM p WHERE scale IS NOT NULL GROUP BY scale, gram)
SELECT CAST(row_number() OVER (ORDER BY n_digests DESC, scale, gram) AS INTEGER) AS rank,
       scale, gram, n_digests, CAST(n_digests * (n_digests - 1) / 2 AS BIGINT) AS pair_load
FROM k ORDER BY n_digests DESC, scale, gram LIMIT 100
"""

TAKE_PROBES_SQL = f"""
SELECT * FROM ({BUILD_INDEX_SQL}) ORDER BY digest, obs_id LIMIT 100
"""

_REQUEST_POSTINGS = f"""
SELECT digest, 1 AS part, block_size AS scale, unnest(grams) AS gram FROM rd
UNION ALL
SELECT digest, 2, CASE WHEN block_size <= 4611686018427387903 THEN block_size * 2 END, unnest(double_grams) FROM rd
"""

CANDIDATES_OVERLAP_SQL = f"""
WITH cp AS ({EXPLODE_INDEX_SQL}),
r AS (SELECT * REPLACE (trim(digest, {_TRIMMED}) AS digest) FROM lookup_requests WHERE ({_DIGEST_ERROR}) IS NULL),
rn AS (SELECT DISTINCT digest, CAST(split_part(digest, ':', 1) AS BIGINT) AS block_size,
              {_COLLAPSE.format(s="split_part(digest, ':', 2)")} AS s,
              {_COLLAPSE.format(s="split_part(digest, ':', 3)")} AS ds FROM r),
rd AS (SELECT digest, block_size, {_grams("s")} AS grams, {_grams("ds")} AS double_grams FROM rn),
pp AS ({_REQUEST_POSTINGS})
SELECT DISTINCT cp.digest AS corpus_digest, pp.digest AS probe_digest
FROM cp JOIN pp ON cp.scale = pp.scale AND cp.gram = pp.gram
"""

CANDIDATES_POSTINGS_SQL = f"""
SELECT * FROM ({CANDIDATES_OVERLAP_SQL}) WHERE corpus_digest <> probe_digest
"""

# Query name -> reference SQL.
BY_QUERY = {
    "build_index": BUILD_INDEX_SQL,
    "explode_index": EXPLODE_INDEX_SQL,
    "index_statistics": INDEX_STATISTICS_SQL,
    "gram_skew_profile": GRAM_SKEW_PROFILE_SQL,
    "take_probes": TAKE_PROBES_SQL,
    "candidates_overlap": CANDIDATES_OVERLAP_SQL,
    "candidates_postings": CANDIDATES_POSTINGS_SQL,
    "scan_digests": SCAN_DIGESTS_SQL,
    "normalize_digests": NORMALIZE_DIGESTS_SQL,
    "build_text_index": BUILD_TEXT_INDEX_SQL,
    "parse_digests": PARSE_DIGESTS_SQL,
    "clean_reports": CLEAN_REPORTS_SQL,
    "block_size_histogram": BLOCK_SIZE_HISTOGRAM_SQL,
    "distinct_digest_catalog": DISTINCT_DIGEST_CATALOG_SQL,
    "invalid_digest_report": INVALID_DIGEST_REPORT_SQL,
    "sha256_digest_conflicts": SHA256_DIGEST_CONFLICTS_SQL,
    "shared_digest_files": SHARED_DIGEST_FILES_SQL,
    "feed_overlap": FEED_OVERLAP_SQL,
    "blob_duplicate_content": BLOB_DUPLICATE_CONTENT_SQL,
    "all_pairs": ALL_PAIRS_SQL,
}
