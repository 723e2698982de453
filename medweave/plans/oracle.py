"""DuckDB SQL stating what some jobs return, over views named like the input tables.

These are independent restatements used to test the Spark jobs; the jobs do
not use them. Regular expressions here are RE2 (ASCII classes), which is
what the rules mean.
"""

# Synonym rewrites of one text column, in the rules' order.
def _synonyms(c: str) -> str:
    rules = [
        (r"modified[- ]release|sustained[- ]release|extended[- ]release|time[- ]release"
         r"|prolonged[- ]release|\bm\/?\.?r\b|\bs\/?\.?r\b", "modified-release"),
        (r"\bsugar[- ]free\b|\bs\.?f\b", "sugar free"),
        (r" & ", " and "),
        (r"tablets? sugar\s?-?coated|tablets? film\s?-?coated|sugar\s?-?coated tablets?"
         r"|film\s?-?coated tablets?", "oral tablet"),
        (r"gastro-resistant|enteric coated|e/c|gastro-res", "gastro resistant"),
        (r"non-coated", "uncoated"),
    ]
    out = c
    for pattern, replacement in rules:
        out = f"regexp_replace({out}, '{pattern}', '{replacement}', 'g')"
    return out


def _signature(c: str) -> str:
    spaced = f"regexp_replace({c}, '\\[|\\]|\\(|\\)|\\+|&| in |/| for | x |-|\\|', ' ', 'g')"
    spaced = f"regexp_replace({spaced}, '([0-9]+\\.?,?[0-9]*)', ' \\1 ', 'g')"
    return (f"array_to_string(list_sort(list_distinct(list_filter(string_split({spaced}, ' '), "
            f"lambda x: x <> ''))), ',')")


DISTINCT_TEXTS = "(SELECT DISTINCT lower(medication_name_value) AS original_description FROM med_orders " \
                 "WHERE medication_name_value IS NOT NULL)"

DROP_NULL_TEXT_SQL = """
SELECT dataset_id, submission_id, medication_name_value, form_in_text, META.EVENT_ID AS event_id
FROM med_orders WHERE medication_name_value IS NOT NULL
"""

READ_SUBMISSIONS_SQL = """
SELECT dataset_id, submission_id, medication_name_value AS original_description, form_in_text,
       META.EVENT_ID AS event_id
FROM med_orders
"""

NORMALISED_SYNONYMS_SQL = f"""
SELECT original_description, {_synonyms('original_description')} AS result FROM {DISTINCT_TEXTS}
"""

NORMALISED_UNITS_SQL = f"""
SELECT original_description,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
  regexp_replace(original_description, 'units/1ml', 'unit/ml', 'g'), 'mcg/ml', 'microgram/ml', 'g'),
  'mcg/hr', 'microgram/hour', 'g'), 'mcg', 'microgram', 'g'), '1000\\s*ml', '1litre', 'g'),
  '1,000\\s*ml', '1litre', 'g'), '2000\\s*ml', '2litre', 'g'), '2,000\\s*ml', '2litre', 'g') AS result
FROM {DISTINCT_TEXTS}
"""

_SEPARATOR = "([0-9]+\\s*([A-Za-z0-9_]|%)+)\\s*-+\\s*([0-9]+\\s*\\.*([A-Za-z0-9_]|%)+)"
NORMALISED_DOSE_SEPARATORS_SQL = f"""
SELECT original_description,
  regexp_replace(regexp_replace(original_description, '{_SEPARATOR}', '\\1/\\3', 'g'),
                 '{_SEPARATOR}', '\\1/\\3', 'g') AS result
FROM {DISTINCT_TEXTS}
"""

TOKEN_SIGNATURE_SQL = f"""
SELECT original_description, {_signature('original_description')} AS signature FROM {DISTINCT_TEXTS}
"""

COMPOSED_DESCRIPTION_SQL = """
WITH k AS (SELECT DISTINCT lower(medication_name_value) AS original_description, lower(form_in_text) AS form_in_text
           FROM med_orders WHERE medication_name_value IS NOT NULL)
SELECT original_description, form_in_text, original_description AS description_without_form,
  CASE WHEN form_in_text IS NULL OR form_in_text = ' ' OR contains(form_in_text, 'other (add comment)')
            OR contains(original_description, form_in_text)
       THEN original_description ELSE original_description || ' ' || form_in_text END AS description
FROM k
"""

NUMBERS_AGREE_SQL = """
WITH p AS (SELECT DISTINCT original_description, match_term FROM reviewed_matches
           WHERE original_description IS NOT NULL AND match_term IS NOT NULL),
n AS (SELECT original_description, match_term,
        list_sort(list_distinct(list_transform(regexp_extract_all(original_description, '\\.?[0-9][0-9.]*'),
              lambda x: CASE WHEN starts_with(x, '.') THEN '0' || x ELSE x END))) AS a,
        list_sort(list_distinct(list_transform(regexp_extract_all(match_term, '\\.?[0-9][0-9.]*'),
              lambda x: CASE WHEN starts_with(x, '.') THEN '0' || x ELSE x END))) AS b
      FROM p)
SELECT original_description, match_term, a = b AS agree FROM n
"""

CURRENT_CONCEPTS_SQL = f"""
WITH c AS (
  SELECT DISTINCT VTMID AS concept_id, 'VTMID' AS id_level, lower(NM) AS display_name,
         NULL::VARCHAR AS vmp_id, VTMID AS vtm_id FROM vtm WHERE INVALID IS NULL
  UNION ALL
  SELECT VPID, 'VPID', lower(NM), VPID, VTMID FROM vmp WHERE INVALID IS NULL
  UNION ALL
  SELECT a.APID, 'APID', lower(a.NM), a.VPID, v.VTMID FROM amp a LEFT JOIN vmp v ON a.VPID = v.VPID
  WHERE a.INVALID IS NULL)
SELECT concept_id, id_level, {_synonyms('display_name')} AS name, display_name, vmp_id, vtm_id FROM c
"""

HISTORIC_CONCEPTS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'APID' AS id_level, APID AS concept_id, lower(NM_PREV) AS prev_name, NULL::VARCHAR AS prev_id
  FROM amp WHERE INVALID IS NULL AND NM_PREV IS NOT NULL
  UNION ALL
  SELECT 'VPID', VPID, lower(NMPREV), VPIDPREV FROM vmp
  WHERE INVALID IS NULL AND (NMPREV IS NOT NULL OR VPIDPREV IS NOT NULL)
  UNION ALL
  SELECT 'VTMID', VTMID, NULL, VTMIDPREV FROM vtm WHERE INVALID IS NULL AND VTMIDPREV IS NOT NULL)
WHERE prev_name IS NULL OR prev_name NOT IN ('codeine phosphate', 'citric acid monohydrate',
  'methadone hydrochloride', 'peppermint oil', 'balneum', 'cosopt')
"""

DEDUPED_CONCEPT_NAMES_SQL = """
SELECT lower(NM) AS name,
       arg_min(APID, (APID::HUGEINT, VPID::HUGEINT)) AS APID,
       arg_min(VPID, (APID::HUGEINT, VPID::HUGEINT)) AS VPID,
       count(*) AS n_amps
FROM amp WHERE INVALID IS NULL GROUP BY lower(NM)
"""

VOCABULARY_DUPLICATES_SQL = """
SELECT 'VTMID' AS id_level, VTMID AS vtm_id, lower(NM) AS name, count(*) AS copies
FROM vtm WHERE INVALID IS NULL GROUP BY VTMID, lower(NM) HAVING count(*) > 1
UNION ALL
SELECT 'VPID', VTMID, lower(NM), count(*) FROM vmp WHERE INVALID IS NULL
GROUP BY VTMID, lower(NM) HAVING count(*) > 1
"""

ALL_CONCEPT_IDS_SQL = """
SELECT DISTINCT * FROM (
  SELECT APID AS id, NM AS name, 'AMP' AS level FROM amp
  UNION ALL SELECT VPID, NM, 'VMP' FROM vmp
  UNION ALL SELECT VPIDPREV, NM, 'VMP' FROM vmp WHERE VPIDPREV IS NOT NULL
  UNION ALL SELECT VTMID, NM, 'VTM' FROM vtm
  UNION ALL SELECT VTMIDPREV, NM, 'VTM' FROM vtm WHERE VTMIDPREV IS NOT NULL)
"""

_SCORE = "TRY_CAST(regexp_replace(score, '^\\s+|\\s+$', '', 'g') AS DOUBLE)"

REVIEW_VERDICTS_SQL = f"""
SELECT lower(original_description) AS original_description, lower(form_in_text) AS form_in_text, match_id,
       count(*) AS n_reviews,
       coalesce(bool_or({_SCORE} IN (3, 4)), false) AS rejected,
       CASE WHEN coalesce(bool_or({_SCORE} IN (3, 4)), false) THEN 'mapping to an incorrect medication' END
         AS reason
FROM reviewed_matches GROUP BY 1, 2, 3
"""

REVIEW_CONFLICTS_SQL = f"""
SELECT * FROM (
  SELECT lower(original_description) AS original_description, lower(form_in_text) AS form_in_text, match_id,
         list_sort(list_distinct(list({_SCORE}::INTEGER) FILTER (WHERE {_SCORE} IS NOT NULL))) AS scores,
         count(*) AS n_reviews
  FROM reviewed_matches GROUP BY 1, 2, 3)
WHERE len(scores) >= 2
"""

ATTACHED_TERMS_SQL = """
WITH names AS (
  SELECT VTMID AS id, 'VTM' AS lvl, min(lower(NM)) AS nm FROM vtm WHERE INVALID IS NULL GROUP BY 1, 2
  UNION ALL SELECT VPID, 'VMP', min(lower(NM)) FROM vmp WHERE INVALID IS NULL GROUP BY 1, 2
  UNION ALL SELECT APID, 'AMP', min(lower(NM)) FROM amp WHERE INVALID IS NULL GROUP BY 1, 2),
g AS (SELECT DISTINCT original_description, ws_id, ws_id_level FROM ground_truth)
SELECT g.original_description, g.ws_id, g.ws_id_level, n.nm AS match_term
FROM g LEFT JOIN names n ON g.ws_id = n.id AND g.ws_id_level = n.lvl
"""

PROMOTED_LEAVES_SQL = """
WITH a AS (SELECT APID, VPID, lower(NM) AS nm FROM amp WHERE INVALID IS NULL),
s AS (SELECT nm, count(*) AS n FROM a GROUP BY nm),
g AS (SELECT DISTINCT original_description, ws_id FROM ground_truth WHERE ws_id_level = 'AMP')
SELECT g.original_description, g.ws_id,
  CASE WHEN s.n > 1 OR coalesce(lower(v.NM) = a.nm, false) THEN a.VPID ELSE a.APID END AS match_id,
  CASE WHEN s.n > 1 OR coalesce(lower(v.NM) = a.nm, false) THEN 'VPID' ELSE 'APID' END AS id_level,
  (s.n > 1 OR coalesce(lower(v.NM) = a.nm, false)) AS promoted
FROM g JOIN a ON g.ws_id = a.APID JOIN s ON s.nm = a.nm LEFT JOIN vmp v ON v.VPID = a.VPID
"""

TOP_DESCRIPTIONS_SQL = """
WITH k AS (SELECT dataset_id, lower(medication_name_value) AS original_description,
                  lower(form_in_text) AS form_in_text
           FROM med_orders WHERE medication_name_value IS NOT NULL),
c AS (SELECT dataset_id, original_description, form_in_text, count(*) AS n_lines FROM k GROUP BY ALL),
t AS (SELECT dataset_id, sum(n_lines) AS total FROM c GROUP BY 1),
r AS (SELECT c.*, row_number() OVER (PARTITION BY dataset_id ORDER BY n_lines DESC,
             original_description ASC NULLS FIRST, form_in_text ASC NULLS FIRST) AS rank FROM c)
SELECT r.dataset_id, r.rank::INTEGER AS rank, r.original_description, r.form_in_text, r.n_lines,
       r.n_lines / t.total AS share
FROM r JOIN t USING (dataset_id) WHERE r.rank <= 20
"""

NEW_KEYS_BY_MONTH_SQL = """
WITH k AS (SELECT submission_id, lower(medication_name_value) AS t, lower(form_in_text) AS f
           FROM med_orders WHERE medication_name_value IS NOT NULL),
m AS (SELECT t, f, submission_id, count(*) AS lines FROM k GROUP BY ALL),
fm AS (SELECT t, f, min(submission_id) AS first FROM m GROUP BY t, f)
SELECT m.submission_id, count(*) AS n_keys, count(*) FILTER (WHERE m.submission_id = fm.first) AS n_new,
       coalesce(sum(lines) FILTER (WHERE m.submission_id = fm.first), 0) AS n_new_lines
FROM m JOIN fm ON m.t = fm.t AND m.f IS NOT DISTINCT FROM fm.f GROUP BY m.submission_id
"""

FREQUENT_DESCRIPTIONS_SQL = """
WITH k AS (SELECT lower(medication_name_value) AS original_description, lower(form_in_text) AS form_in_text
           FROM med_orders WHERE medication_name_value IS NOT NULL),
c AS (SELECT original_description, form_in_text, count(*) AS approx_lines FROM k GROUP BY ALL)
SELECT * FROM c WHERE approx_lines >= 0.01 * (SELECT count(*) FROM k)
"""

REQUEST_STATUS_SQL = """
WITH r AS (SELECT DISTINCT dataset_id, submission_id FROM requests),
a AS (SELECT dataset_id, submission_id, count(*) AS n_responses, bool_or(status = 'success') AS has_success,
             arg_max(status, (run_date, status)) AS last_status, max(run_date) AS last_run_date
      FROM responses GROUP BY 1, 2)
SELECT r.dataset_id, r.submission_id, coalesce(a.n_responses, 0) AS n_responses,
       coalesce(a.has_success, false) AS has_success, a.last_status, a.last_run_date,
       coalesce(a.n_responses, 0) > 0 AND NOT coalesce(a.has_success, false)
         AND coalesce(a.last_status IN ('running', 'processing', 'running_final_batch'), false) AS stopped
FROM r LEFT JOIN a USING (dataset_id, submission_id)
"""

UNSEEN_BATCH_SQL = """
WITH k AS (SELECT DISTINCT lower(medication_name_value) AS original_description, lower(form_in_text) AS form_in_text
           FROM med_orders WHERE medication_name_value IS NOT NULL)
SELECT original_description, form_in_text, (SELECT count(*) FROM k) <= 10000 AS exhausted
FROM k ORDER BY original_description ASC NULLS FIRST, form_in_text ASC NULLS FIRST LIMIT 10000
"""

VOCABULARY_INTEGRITY_SQL = """
WITH vs AS (SELECT VPID, bool_or(INVALID IS NULL) AS ok FROM vmp GROUP BY VPID),
ts AS (SELECT VTMID, bool_or(INVALID IS NULL) AS ok FROM vtm GROUP BY VTMID),
as_ AS (SELECT APID, bool_or(INVALID IS NULL) AS ok FROM amp GROUP BY APID)
SELECT DISTINCT * FROM (
  SELECT 'amp' AS source_table, a.APID AS id,
         CASE WHEN vs.VPID IS NULL THEN 'amp_parent_missing' ELSE 'amp_parent_invalid' END AS problem
  FROM amp a LEFT JOIN vs ON a.VPID = vs.VPID
  WHERE a.INVALID IS NULL AND a.VPID IS NOT NULL AND (vs.VPID IS NULL OR NOT vs.ok)
  UNION ALL
  SELECT 'vmp', v.VPID, CASE WHEN ts.VTMID IS NULL THEN 'vmp_parent_missing' ELSE 'vmp_parent_invalid' END
  FROM vmp v LEFT JOIN ts ON v.VTMID = ts.VTMID
  WHERE v.INVALID IS NULL AND v.VTMID IS NOT NULL AND (ts.VTMID IS NULL OR NOT ts.ok)
  UNION ALL
  SELECT 'amp_parsed', p.APID, CASE WHEN as_.APID IS NULL THEN 'parsed_concept_missing'
                                    ELSE 'parsed_concept_invalid' END
  FROM amp_parsed p LEFT JOIN as_ ON p.APID = as_.APID WHERE as_.APID IS NULL OR NOT as_.ok
  UNION ALL
  SELECT 'vmp_parsed', p.VPID, CASE WHEN vs.VPID IS NULL THEN 'parsed_concept_missing'
                                    ELSE 'parsed_concept_invalid' END
  FROM vmp_parsed p LEFT JOIN vs ON p.VPID = vs.VPID WHERE vs.VPID IS NULL OR NOT vs.ok)
"""

EXACT_TIERED_MATCH_SQL = f"""
WITH c AS ({CURRENT_CONCEPTS_SQL}),
h AS ({HISTORIC_CONCEPTS_SQL}),
idx AS (
  SELECT {_signature('name')} AS sig, concept_id, id_level,
         CASE id_level WHEN 'VTMID' THEN 1 WHEN 'APID' THEN 2 ELSE 3 END AS tier FROM c
  UNION ALL
  SELECT {_signature(_synonyms('lower(prev_name)'))}, concept_id, id_level,
         CASE id_level WHEN 'APID' THEN 4 ELSE 5 END FROM h
  WHERE prev_name IS NOT NULL AND id_level IN ('APID', 'VPID')),
best AS (SELECT sig, arg_min(concept_id, (tier, concept_id::HUGEINT)) AS match_id,
                arg_min(id_level, (tier, concept_id::HUGEINT)) AS id_level,
                min(tier) AS tier FROM idx WHERE sig IS NOT NULL GROUP BY sig),
d AS (SELECT original_description, {_signature(_synonyms('original_description'))} AS sig FROM {DISTINCT_TEXTS})
SELECT d.original_description, b.match_id, b.id_level,
       CASE WHEN b.tier <= 3 THEN 'exact_by_name' WHEN b.tier IS NOT NULL THEN 'exact_by_prev_name' END
         AS match_level
FROM d LEFT JOIN best b ON d.sig = b.sig
"""


_MONTH_START = "make_timestamp(substr(submission_id, 1, 4)::INTEGER, substr(submission_id, 5, 2)::INTEGER, 1, 0, 0, 0)"

SUBMISSION_PROFILE_SQL = f"""
WITH base AS (
  SELECT dataset_id, submission_id, count(*) AS n_lines,
         count(*) FILTER (WHERE medication_name_value IS NULL) AS n_null_text,
         count(*) FILTER (WHERE META.EVENT_DATETIME < {_MONTH_START}) AS n_late
  FROM med_orders GROUP BY 1, 2),
keys AS (SELECT dataset_id, submission_id, count(*) AS n_keys FROM (
           SELECT DISTINCT dataset_id, submission_id, lower(medication_name_value) AS t, lower(form_in_text) AS f
           FROM med_orders WHERE medication_name_value IS NOT NULL) GROUP BY 1, 2),
d AS (SELECT dataset_id, submission_id, count(*) AS nd FROM (SELECT DISTINCT * FROM med_orders) GROUP BY 1, 2),
r AS (SELECT DISTINCT dataset_id, submission_id, true AS requested FROM requests)
SELECT dataset_id, submission_id, n_lines, n_null_text, coalesce(n_keys, 0) AS n_keys, n_lines - nd AS n_repeated,
       n_late, coalesce(requested, false) AS requested
FROM base LEFT JOIN keys USING (dataset_id, submission_id) LEFT JOIN d USING (dataset_id, submission_id)
LEFT JOIN r USING (dataset_id, submission_id)
"""

_WHITE = "^[\\t\\n\\v\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]*$"

QUARANTINED_LINES_SQL = f"""
WITH g AS (
  SELECT dataset_id, submission_id, medication_name_value, form_in_text, META.EVENT_ID AS event_id,
         META.EVENT_DATETIME AS event_datetime, bool_or(META IS NULL) AS no_meta, count(*) AS copies
  FROM med_orders GROUP BY 1, 2, 3, 4, 5, 6),
r AS (SELECT DISTINCT dataset_id, submission_id, true AS known FROM requests)
SELECT dataset_id, submission_id, medication_name_value, form_in_text, event_id, event_datetime, copies,
  CASE WHEN medication_name_value IS NULL THEN 'null_text'
       WHEN regexp_matches(medication_name_value, '{_WHITE}') THEN 'blank_text'
       WHEN no_meta THEN 'no_meta'
       WHEN known IS NULL THEN 'unknown_request'
       WHEN event_datetime < {_MONTH_START} THEN 'late' END AS reason
FROM g LEFT JOIN r USING (dataset_id, submission_id)
"""

_PENDING = """
p AS (SELECT DISTINCT r.* FROM requests r WHERE NOT EXISTS (
        SELECT 1 FROM responses s WHERE s.dataset_id = r.dataset_id AND s.submission_id = r.submission_id
        AND s.status = 'success')),
u AS (SELECT dataset_id, submission_id FROM p WHERE distinct_records IS NULL
      ORDER BY submission_id, dataset_id LIMIT 1),
m AS (SELECT submission_id, sum(distinct_records) AS s FROM p GROUP BY 1),
run AS (SELECT submission_id, sum(s) OVER (ORDER BY submission_id) AS c FROM m),
w AS (SELECT p.dataset_id, p.submission_id FROM p JOIN run USING (submission_id) WHERE c <= 10000),
f AS (SELECT dataset_id, submission_id FROM p ORDER BY submission_id, dataset_id LIMIT 1),
taken AS (SELECT * FROM u
          UNION ALL SELECT * FROM w WHERE NOT EXISTS (SELECT 1 FROM u)
          UNION ALL SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM u) AND NOT EXISTS (SELECT 1 FROM w))
"""

PENDING_SUBMISSIONS_SQL = f"WITH {_PENDING} SELECT dataset_id, submission_id FROM taken"

STAGED_BATCH_SQL = f"""
WITH {_PENDING},
l AS (SELECT o.* FROM med_orders o JOIN taken t USING (dataset_id, submission_id)
      WHERE o.medication_name_value IS NOT NULL)
SELECT lower(medication_name_value) AS original_description, lower(form_in_text) AS form_in_text,
       count(*) AS n_lines, count(DISTINCT (dataset_id, submission_id)) AS n_requests
FROM l GROUP BY 1, 2
"""

_RM_KEY = ["original_description", "form_in_text", "match_id"]
_RM_OTHER = ["match_term", "score", "comments", "episode_name"]


def _table_diff() -> str:
    on = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in _RM_KEY)
    parts = []
    for c in _RM_OTHER:
        parts.append(f"""SELECT '{c}' AS column_name,
          count(*) FILTER (WHERE a._in IS NOT NULL AND b._in IS NOT NULL AND a.{c} IS DISTINCT FROM b.{c}) AS n_differ,
          count(*) FILTER (WHERE b._in IS NULL) AS n_only_a, count(*) FILTER (WHERE a._in IS NULL) AS n_only_b,
          (SELECT count(*) FROM a) AS rows_a, (SELECT count(*) FROM b) AS rows_b, true AS schema_equal FROM j""")
    return f"""
WITH a AS (SELECT *, 1 AS _in FROM reviewed_matches WHERE starts_with(episode_name, 'review_2024')),
b AS (SELECT *, 1 AS _in FROM reviewed_matches WHERE starts_with(episode_name, 'review_2025')),
j AS (SELECT a.*, b.* FROM a FULL OUTER JOIN b ON {on})
""".replace("SELECT a.*, b.* FROM a FULL OUTER JOIN b", "SELECT * FROM a FULL OUTER JOIN b") + \
        " UNION ALL ".join(p.replace("FROM j", "FROM a FULL OUTER JOIN b ON " + on) for p in parts)


TABLE_DIFF_SQL = _table_diff()

JOINED_GROUND_TRUTH_SQL = f"""
WITH m AS (SELECT DISTINCT lower(original_description) AS od, lower(form_in_text) AS f, match_id
           FROM reviewed_matches),
g AS (SELECT DISTINCT lower(original_description) AS od, ws_id, ws_id_level FROM ground_truth),
ids AS ({ALL_CONCEPT_IDS_SQL}),
n AS (SELECT id, min(name) AS name, min(level) AS level FROM ids GROUP BY id)
SELECT m.od AS original_description, m.f AS form_in_text, m.match_id, nm.name AS match_name,
       nm.level AS match_level, g.ws_id, coalesce(g.ws_id_level, nt.level) AS true_level
FROM m JOIN g ON m.od = g.od LEFT JOIN n nm ON nm.id = m.match_id LEFT JOIN n nt ON nt.id = g.ws_id
"""

ACCURACY_SUMMARY_SQL = f"""
WITH jg AS ({JOINED_GROUND_TRUTH_SQL}),
lin AS (SELECT DISTINCT * FROM (
  SELECT a.APID AS id, a.VPID AS parent, v.VTMID AS grandparent, v.VTMID AS root
  FROM amp a LEFT JOIN vmp v ON a.VPID = v.VPID
  UNION ALL SELECT VPID, VTMID, NULL, VTMID FROM vmp
  UNION ALL SELECT VTMID, NULL, NULL, VTMID FROM vtm)),
k AS (
  SELECT jg.*, CASE
    WHEN jg.match_id = jg.ws_id THEN 'same'
    WHEN coalesce(jg.match_id = lt.parent OR jg.match_id = lt.grandparent, false) THEN 'ancestor'
    WHEN coalesce(jg.ws_id = lm.parent OR jg.ws_id = lm.grandparent, false) THEN 'descendant'
    WHEN coalesce(lm.root = lt.root, false) THEN 'same_root'
    ELSE 'different' END AS pipeline_mismatch
  FROM jg LEFT JOIN lin lm ON lm.id = jg.match_id LEFT JOIN lin lt ON lt.id = jg.ws_id)
SELECT match_level AS pipeline_match_id_level, NULL::VARCHAR AS pipeline_match_level,
       true_level AS source_match_id_level, pipeline_mismatch, count(*) AS total_match_count
FROM k GROUP BY ALL
"""


def _stop_lexicon() -> str:
    from medweave.functions import rules as R
    extras = ", ".join("'" + w.replace("'", "''") + "'" for w in R.EXTRA_STOP_WORDS + R.FLAVOURS)
    return f"""
WITH base AS (SELECT trim(lower("DESC")) AS w FROM form UNION ALL SELECT trim(lower("DESC")) FROM unit_of_measure
              UNION ALL SELECT unnest([{extras}])),
pieces AS (SELECT unnest(string_split_regex(w, '[-/]')) AS w FROM base WHERE regexp_matches(w, '[-/]')),
words AS (SELECT w FROM base UNION ALL SELECT w FROM pieces WHERE w <> '')
SELECT DISTINCT unnest([w, w || 's', w || 'es']) AS word FROM words
"""


STOP_LEXICON_SQL = _stop_lexicon()


def _veto_qualifiers() -> str:
    a = _synonyms("lower(original_description)")
    b = _synonyms("lower(match_term)")
    checks = []
    for q in ["sugar free", "gastro resistant", "cfc-free", "orodispersible", "preservative free", "chewable",
              "electrolyte"]:
        checks.append(f"(contains(a, '{q}') <> contains(b, '{q}'))")
    checks.append("(regexp_matches(a, '\\bdispersible\\b') <> regexp_matches(b, '\\bdispersible\\b'))")
    return f"""
WITH p AS (SELECT DISTINCT original_description, match_term FROM reviewed_matches
           WHERE original_description IS NOT NULL AND match_term IS NOT NULL),
n AS (SELECT original_description, match_term, {a} AS a, {b} AS b FROM p)
SELECT original_description, match_term, ({' OR '.join(checks)}) AS vetoed FROM n
"""


VETO_QUALIFIERS_SQL = _veto_qualifiers()


ORDER_STREAM_INTAKE_SQL = """
SELECT lower(medication_name_value) AS original_description, lower(form_in_text) AS form_in_text,
       count(*) AS n_lines, min(submission_id) AS first_submission_id, count(DISTINCT dataset_id) AS n_datasets
FROM med_orders WHERE medication_name_value IS NOT NULL GROUP BY 1, 2
"""

ORACLE_SQL: dict[str, str] = {
    "drop_null_text": DROP_NULL_TEXT_SQL,
    "read_submissions": READ_SUBMISSIONS_SQL,
    "normalise_synonyms": NORMALISED_SYNONYMS_SQL,
    "normalise_units": NORMALISED_UNITS_SQL,
    "normalise_dose_separators": NORMALISED_DOSE_SEPARATORS_SQL,
    "token_signature": TOKEN_SIGNATURE_SQL,
    "compose_description": COMPOSED_DESCRIPTION_SQL,
    "numbers_agree": NUMBERS_AGREE_SQL,
    "current_concepts": CURRENT_CONCEPTS_SQL,
    "historic_concepts": HISTORIC_CONCEPTS_SQL,
    "dedupe_concept_names": DEDUPED_CONCEPT_NAMES_SQL,
    "vocabulary_duplicates": VOCABULARY_DUPLICATES_SQL,
    "all_concept_ids": ALL_CONCEPT_IDS_SQL,
    "apply_reviews": REVIEW_VERDICTS_SQL,
    "review_conflicts": REVIEW_CONFLICTS_SQL,
    "attach_terms": ATTACHED_TERMS_SQL,
    "promote_ambiguous_leaf": PROMOTED_LEAVES_SQL,
    "top_descriptions": TOP_DESCRIPTIONS_SQL,
    "new_keys_by_month": NEW_KEYS_BY_MONTH_SQL,
    "frequent_descriptions": FREQUENT_DESCRIPTIONS_SQL,
    "request_status": REQUEST_STATUS_SQL,
    "unseen_batch": UNSEEN_BATCH_SQL,
    "vocabulary_integrity": VOCABULARY_INTEGRITY_SQL,
    "exact_tiered_match": EXACT_TIERED_MATCH_SQL,
    "submission_profile": SUBMISSION_PROFILE_SQL,
    "quarantine_order_lines": QUARANTINED_LINES_SQL,
    "pending_submissions": PENDING_SUBMISSIONS_SQL,
    "stage_pending_batch": STAGED_BATCH_SQL,
    "table_diff": TABLE_DIFF_SQL,
    "join_ground_truth": JOINED_GROUND_TRUTH_SQL,
    "accuracy_summary": ACCURACY_SUMMARY_SQL,
    "stop_lexicon": STOP_LEXICON_SQL,
    "veto_qualifiers": VETO_QUALIFIERS_SQL,
    "order_stream_intake": ORDER_STREAM_INTAKE_SQL,
}
