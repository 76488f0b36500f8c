"""Reference SQL for the jobs, written for DuckDB over the same tables registered as views by name.

These are independent, brute-force statements of what the jobs compute: CSV
fields come from splitting at every comma and re-joining the pieces that fall
inside quotes, line ids from a global ``row_number``, and neighbours from the
full cross product of test and training rows ranked by a window. They serve as
test oracles at small scale; the Spark jobs compute the same results without
any of these single-node shortcuts.

The distance sums the squared differences in feature order and the scaling
divides by (hi - lo) exactly as the Spark expressions do, so both sides round
identically.
"""

from __future__ import annotations

NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _u(id_expr: str, seed: int) -> str:
    return f"(('0x' || substr(md5('{seed}:' || CAST({id_expr} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


def _number(x: str) -> str:
    t = f"trim({x})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{NUMBER_RE}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _amount(x: str) -> str:
    cleaned = _number(f"replace(trim({x}), ',', '')")
    return f"(CASE WHEN trim({x}) = '-' THEN 0.0::DOUBLE ELSE {cleaned} END)"


def _fields_ctes(table: str, keys: str) -> str:
    """CTEs ending in ``fields``: keys..., line, fields (unquoted), n_fields."""
    return f"""
pieces AS (
  SELECT {keys}, line,
         unnest(string_split(line, ',')) AS piece,
         unnest(range(1, len(string_split(line, ',')) + 1)) AS pos
  FROM {table}
),
counted AS (
  SELECT *, length(piece) - length(replace(piece, '"', '')) AS nq FROM pieces
),
opened AS (
  SELECT *, coalesce(sum(nq) OVER (PARTITION BY {keys} ORDER BY pos
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM counted
),
numbered AS (
  SELECT *, sum(CASE WHEN before % 2 = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY {keys} ORDER BY pos) AS fno
  FROM opened
),
joined AS (
  SELECT {keys}, line, fno, string_agg(piece, ',' ORDER BY pos) AS raw FROM numbered GROUP BY ALL
),
unquoted AS (
  SELECT {keys}, line, fno,
         CASE WHEN length(raw) >= 2 AND starts_with(raw, '"') AND ends_with(raw, '"')
              THEN replace(substring(raw, 2, length(raw) - 2), '""', '"') ELSE raw END AS field
  FROM joined
),
fields AS (
  SELECT {keys}, line, list(field ORDER BY fno) AS fields, count(*)::INTEGER AS n_fields
  FROM unquoted GROUP BY ALL
)"""


def _classified_ctes(table: str, keys: str, ids: str, numbers: tuple[int, ...] = (11, 18, 19, 32, 33), label: int = 6) -> str:
    """CTEs ending in ``classified`` (fields, kind, name, features, label) joined to ``ids``."""
    nums = {p: f"n{p}" for p in numbers}
    num_cols = ",\n         ".join(f"{_number(f'fields[{p + 1}]')} AS {n}" for p, n in nums.items())
    any_bad = " OR ".join(f"{n} IS NULL" for n in nums.values())
    return f"""{_fields_ctes(table, keys)},
parsed AS (
  SELECT f.*, i.id,
         {_amount('fields[6]')} AS amount,
         {num_cols}
  FROM fields f JOIN {ids} i USING ({keys})
),
classified AS (
  SELECT *,
         CASE WHEN regexp_matches(line, '^\\s*$') THEN 'blank'
              WHEN fields[1] = 'slug' THEN 'header'
              WHEN n_fields < 34 THEN 'short'
              WHEN amount IS NULL THEN 'bad_amount'
              WHEN {any_bad} THEN 'bad_number'
              ELSE 'company' END AS kind,
         fields[2] AS name,
         [amount, {', '.join(nums.values())}] AS features,
         fields[{label + 1}] AS label
  FROM parsed
)"""


LINE_IDS = """line_ids AS (
  SELECT file_name, line_no, (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS id
  FROM funding_lines
)"""

FUNDING_BASE = f"""{LINE_IDS},
{_classified_ctes('funding_lines', 'file_name, line_no', 'line_ids')},
companies AS (SELECT id, name, features, label FROM classified WHERE kind = 'company'),
sampled AS (SELECT * FROM companies WHERE {_u('id', 1)} < 0.01)"""


def _scale_list(f: str, dims: int) -> str:
    parts = [
        f"CASE WHEN hi[{i}] = lo[{i}] THEN 0.0::DOUBLE ELSE ({f}[{i}] - lo[{i}]) / (hi[{i}] - lo[{i}]) END"
        for i in range(1, dims + 1)
    ]
    return "[" + ", ".join(parts) + "]"


def _distance(a: str, b: str, dims: int) -> str:
    terms = " + ".join(f"({a}[{i}] - {b}[{i}]) * ({a}[{i}] - {b}[{i}])" for i in range(1, dims + 1))
    return f"sqrt({terms})"


def _manhattan(a: str, b: str, dims: int) -> str:
    return "(" + " + ".join(f"abs({a}[{i}] - {b}[{i}])" for i in range(1, dims + 1)) + ")"


def _cosine(a: str, b: str, dims: int) -> str:
    dot, aa, bb = ("(" + " + ".join(f"{x}[{i}] * {y}[{i}]" for i in range(1, dims + 1)) + ")" for x, y in ((a, b), (a, a), (b, b)))
    return f"CASE WHEN {aa} = 0 AND {bb} = 0 THEN 0.0 WHEN {aa} = 0 OR {bb} = 0 THEN 1.0 ELSE 1.0 - {dot} / sqrt({aa} * {bb}) END"


def _stats(train: str, dims: int, group: str = "") -> str:
    g = f"{group}, " if group else ""
    lo = ", ".join(f"min(f[{i}])" for i in range(1, dims + 1))
    hi = ", ".join(f"max(f[{i}])" for i in range(1, dims + 1))
    gb = f" GROUP BY {group}" if group else ""
    return f"SELECT {g}[{lo}] AS lo, [{hi}] AS hi FROM {train}{gb}"


def holdout_ctes(rows: str, dims: int, k: int | str = 5, scale: bool = True, distance=_distance, seed: int = 42) -> str:
    """CTEs over ``rows`` (id, f, label) ending in nn, preds, scored and report."""
    if scale:
        scaled = f"""stats AS ({_stats('train_raw', dims)}),
train AS (SELECT id, {_scale_list('f', dims)} AS f, label FROM train_raw, stats),
test AS (SELECT id, {_scale_list('f', dims)} AS f, label FROM test_raw, stats)"""
    else:
        scaled = """train AS (SELECT * FROM train_raw),
test AS (SELECT * FROM test_raw)"""
    return f"""split_rows AS (
  SELECT *, CASE WHEN {_u('id', seed)} < 0.5 THEN 'train' ELSE 'test' END AS split FROM {rows}
),
train_raw AS (SELECT id, f, label FROM split_rows WHERE split = 'train'),
test_raw AS (SELECT id, f, label FROM split_rows WHERE split = 'test'),
{scaled},
pairs AS (
  SELECT q.id, t.id AS neighbor_id, t.label AS neighbor_label, {distance('q.f', 't.f', dims)} AS distance
  FROM test q CROSS JOIN train t
),
nn AS (
  SELECT id, (row_number() OVER (PARTITION BY id ORDER BY distance, neighbor_id))::INTEGER AS rank,
         neighbor_id, neighbor_label, distance
  FROM pairs QUALIFY rank <= {k}
),
tally AS (SELECT id, neighbor_label AS label, count(*) AS n FROM nn GROUP BY ALL),
preds AS (
  SELECT id, label AS prediction, n::INTEGER AS votes FROM tally
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, label ASC) = 1
),
scored AS (SELECT t.id, t.label, p.prediction FROM preds p JOIN test t USING (id)),
{report_ctes('scored')}"""


def report_ctes(scored: str, group: str = "") -> str:
    """CTEs over ``scored`` (group..., label, prediction) ending in ``report``."""
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group}" if group else ""
    on = f"{group}, label" if group else "label"
    return f"""conf AS (SELECT {g}label, prediction, count(*) AS n FROM {scored} GROUP BY ALL),
actual AS (
  SELECT {g}label, sum(n) AS support, sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp
  FROM conf GROUP BY ALL
),
predicted AS (SELECT {g}prediction AS label, sum(n) AS npred FROM conf GROUP BY ALL),
report AS (
  SELECT {g}a.label, a.support::BIGINT AS support, a.tp::BIGINT AS tp,
         coalesce(a.tp::DOUBLE / p.npred::DOUBLE, 0.0) AS precision,
         a.tp::DOUBLE / a.support::DOUBLE AS recall,
         CASE WHEN a.tp = 0 THEN 0.0 ELSE 2.0 * a.tp::DOUBLE / (coalesce(p.npred, 0) + a.support)::DOUBLE END AS f1,
         (sum(a.tp) OVER ({part}))::DOUBLE / (sum(a.support) OVER ({part}))::DOUBLE AS accuracy
  FROM actual a LEFT JOIN predicted p USING ({on})
)"""


def sweep_ctes(rows: str, dims: int, scale: bool = True, ks: int = 10, folds: int = 5) -> str:
    """CTEs over ``rows`` (id, f, label) ending in ``means`` (metric, neighbors, label, value, n_folds)."""
    if scale:
        scaled = f"""stats AS ({_stats('train_raw', dims, 'fold')}),
train AS (SELECT t.fold, id, {_scale_list('f', dims)} AS f, label FROM train_raw t JOIN stats s USING (fold)),
test AS (SELECT t.fold, id, {_scale_list('f', dims)} AS f, label FROM test_raw t JOIN stats s USING (fold))"""
    else:
        scaled = """train AS (SELECT * FROM train_raw),
test AS (SELECT * FROM test_raw)"""
    return f"""positioned AS (
  SELECT *, row_number() OVER (ORDER BY id) - 1 AS p, count(*) OVER () AS n FROM {rows}
),
folded AS (SELECT id, f, label, floor({folds} * p / n)::INTEGER AS fold FROM positioned),
fold_ids AS (SELECT DISTINCT fold FROM folded),
train_raw AS (SELECT g.fold, r.id, r.f, r.label FROM folded r JOIN fold_ids g ON r.fold <> g.fold),
test_raw AS (SELECT fold, id, f, label FROM folded),
{scaled},
pairs AS (
  SELECT q.fold, q.id, t.id AS neighbor_id, t.label AS neighbor_label, {_distance('q.f', 't.f', dims)} AS distance
  FROM test q JOIN train t USING (fold)
),
nn AS (
  SELECT fold, id, row_number() OVER (PARTITION BY fold, id ORDER BY distance, neighbor_id) AS rank, neighbor_label
  FROM pairs QUALIFY rank <= {ks}
),
kk AS (SELECT unnest(range(1, {ks + 1})) AS neighbors),
tally AS (
  SELECT fold, neighbors, id, neighbor_label AS label, count(*) AS n
  FROM nn JOIN kk ON nn.rank <= kk.neighbors GROUP BY ALL
),
preds AS (
  SELECT fold, neighbors, id, label AS prediction FROM tally
  QUALIFY row_number() OVER (PARTITION BY fold, neighbors, id ORDER BY n DESC, label ASC) = 1
),
scored AS (SELECT p.fold, p.neighbors, t.label, p.prediction FROM preds p JOIN test t USING (fold, id)),
{report_ctes('scored', 'fold, neighbors')},
long AS (
  SELECT fold, neighbors, label, 'recall' AS metric, recall AS value FROM report
  UNION ALL SELECT fold, neighbors, label, 'precision', precision FROM report
  UNION ALL SELECT fold, neighbors, label, 'f1', f1 FROM report
),
means AS (
  SELECT metric, neighbors::INTEGER AS neighbors, label, avg(value) AS value, count(*)::INTEGER AS n_folds
  FROM long GROUP BY ALL
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts)


FUNDING_ROWS = "funding_rows AS (SELECT id, features AS f, label FROM sampled)"

EXPORT_FIELDS_SQL = _with(_fields_ctes("funding_lines", "file_name, line_no")) + (
    "\nSELECT file_name, line_no, fields, n_fields FROM fields"
)

LINE_IDS_SQL = "WITH " + LINE_IDS + "\nSELECT file_name, line_no, id FROM line_ids"

LINE_QUARANTINE_SQL = _with(FUNDING_BASE) + (
    "\nSELECT id, file_name, line_no, n_fields, kind AS reason FROM classified"
    " WHERE kind IN ('short', 'bad_amount', 'bad_number')"
)

CLEAN_AMOUNTS_SQL = _with(FUNDING_BASE) + (
    f"\nSELECT id, fields[6] AS raw, {_amount('fields[6]')} AS amount FROM classified"
    " WHERE kind NOT IN ('blank', 'header') AND n_fields >= 6"
)

COMPANIES_SQL = _with(FUNDING_BASE) + "\nSELECT id, name, features, label FROM companies"

EXPORT_FILE_SUMMARY_SQL = _with(FUNDING_BASE) + """
SELECT file_name, count(*)::BIGINT AS n_lines,
       count_if(kind = 'header')::BIGINT AS n_header, count_if(kind = 'blank')::BIGINT AS n_blank,
       count_if(kind = 'company')::BIGINT AS n_company, count_if(kind = 'short')::BIGINT AS n_short,
       count_if(kind = 'bad_amount')::BIGINT AS n_bad_amount, count_if(kind = 'bad_number')::BIGINT AS n_bad_number
FROM classified GROUP BY file_name"""

SAMPLE_SQL = _with(FUNDING_BASE) + "\nSELECT id, name, features, label FROM sampled"

SPLIT_SQL = _with(FUNDING_BASE) + (
    f"\nSELECT id, label, CASE WHEN {_u('id', 42)} < 0.5 THEN 'train' ELSE 'test' END AS split FROM sampled"
)

HOLDOUT_COMPLEMENT_SQL = _with(FUNDING_BASE) + (
    f"\nSELECT id, name, features, label FROM sampled WHERE NOT ({_u('id', 42)} < 0.5)"
)

_FUNDING_HOLDOUT = _with(FUNDING_BASE, FUNDING_ROWS, holdout_ctes("funding_rows", 6))
_FUNDING_HOLDOUT_RAW = _with(FUNDING_BASE, FUNDING_ROWS, holdout_ctes("funding_rows", 6, scale=False))

MINMAX_FIT_SQL = _with(FUNDING_BASE, FUNDING_ROWS, holdout_ctes("funding_rows", 6)) + """
SELECT (u.pos - 1)::INTEGER AS pos, s.lo[u.pos] AS lo, s.hi[u.pos] AS hi
FROM stats s, (SELECT unnest(range(1, 7)) AS pos) u"""

MINMAX_TRANSFORM_SQL = _FUNDING_HOLDOUT + (
    f"\nSELECT id, split, {_scale_list('f', 6)} AS features FROM split_rows, stats"
)

PAIRWISE_DISTANCES_SQL = _FUNDING_HOLDOUT + "\nSELECT id, neighbor_id, neighbor_label, distance FROM pairs"

NEAREST_NEIGHBORS_SQL = _FUNDING_HOLDOUT + "\nSELECT id, rank, neighbor_id, neighbor_label, distance FROM nn"

MAJORITY_VOTE_SQL = _FUNDING_HOLDOUT + "\nSELECT id, prediction, votes FROM preds"

HOLDOUT_PREDICTIONS_SQL = _FUNDING_HOLDOUT + (
    "\nSELECT s.id, c.name, s.label, s.prediction FROM scored s JOIN companies c USING (id)"
)

HOLDOUT_REPORT_SQL = _FUNDING_HOLDOUT + "\nSELECT label, support, precision, recall, f1, accuracy FROM report"

HOLDOUT_REPORT_UNSCALED_SQL = _FUNDING_HOLDOUT_RAW + (
    "\nSELECT label, support, precision, recall, f1, accuracy FROM report"
)

CLASS_LIST_SQL = _FUNDING_HOLDOUT + "\nSELECT DISTINCT label FROM scored"

ACCURACY_SQL = _FUNDING_HOLDOUT + """
SELECT count(*)::BIGINT AS n_test, count_if(label = prediction)::BIGINT AS n_correct,
       coalesce(count_if(label = prediction)::DOUBLE / nullif(count(*), 0)::DOUBLE, 0.0) AS accuracy
FROM scored"""

CONFUSION_COUNTS_SQL = _FUNDING_HOLDOUT + "\nSELECT label, prediction, n::BIGINT AS n FROM conf"

RUN_SUMMARY_SQL = _FUNDING_HOLDOUT + f"""
SELECT (SELECT count(*) FROM funding_lines)::BIGINT AS n_lines,
       (SELECT count_if(kind = 'header') FROM classified)::BIGINT AS n_header,
       (SELECT count_if(kind = 'blank') FROM classified)::BIGINT AS n_blank,
       (SELECT count(*) FROM companies)::BIGINT AS n_companies,
       (SELECT count_if(kind IN ('short', 'bad_amount', 'bad_number')) FROM classified)::BIGINT AS n_quarantined,
       (SELECT count(*) FROM sampled)::BIGINT AS n_sampled,
       (SELECT count(*) FROM train_raw)::BIGINT AS n_train,
       (SELECT count(*) FROM test_raw)::BIGINT AS n_test,
       (SELECT count_if(label = prediction) FROM scored)::BIGINT AS n_correct"""

UNKNOWN_STATUS_SQL = _with(
    FUNDING_BASE,
    f"""known AS (SELECT id, features AS f, label FROM sampled WHERE {_u('id', 42)} < 0.5 AND label <> ''),
stats AS ({_stats('known', 6)}),
train AS (SELECT id, {_scale_list('f', 6)} AS f, label FROM known, stats),
query AS (SELECT id, name, {_scale_list('features', 6)} AS f FROM companies, stats WHERE label = ''),
pairs AS (
  SELECT q.id, t.id AS neighbor_id, t.label AS neighbor_label, {_distance('q.f', 't.f', 6)} AS distance
  FROM query q CROSS JOIN train t
),
nn AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance, neighbor_id) AS rank FROM pairs QUALIFY rank <= 5),
tally AS (SELECT id, neighbor_label AS label, count(*) AS n FROM nn GROUP BY ALL),
preds AS (SELECT id, label AS prediction FROM tally QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, label) = 1)""",
) + "\nSELECT p.id, q.name, p.prediction FROM preds p JOIN query q USING (id)"

KFOLD_ASSIGN_SQL = _with(FUNDING_BASE) + """
SELECT id, floor(5 * p / n)::INTEGER AS fold
FROM (SELECT id, row_number() OVER (ORDER BY id) - 1 AS p, count(*) OVER () AS n FROM sampled)"""

KFOLD_INCLUSIVE_SQL = _with(FUNDING_BASE) + """
SELECT g.fold::INTEGER AS fold, s.id
FROM sampled s, (SELECT unnest(range(0, 5)) AS fold) g, (SELECT count(*) // 5 AS w FROM sampled) c
WHERE s.id >= c.w * g.fold AND s.id <= c.w * (g.fold + 1)"""

_FUNDING_SWEEP = _with(FUNDING_BASE, FUNDING_ROWS, sweep_ctes("funding_rows", 6))

FOLD_MINMAX_FIT_SQL = _FUNDING_SWEEP + """
SELECT s.fold, (u.pos - 1)::INTEGER AS pos, s.lo[u.pos] AS lo, s.hi[u.pos] AS hi
FROM stats s, (SELECT unnest(range(1, 7)) AS pos) u"""

FUNDING_K_SWEEP_SQL = _FUNDING_SWEEP + "\nSELECT metric, neighbors, label, value, n_folds FROM means"

FUNDING_K_SWEEP_UNSCALED_SQL = _with(FUNDING_BASE, FUNDING_ROWS, sweep_ctes("funding_rows", 6, scale=False)) + (
    "\nSELECT metric, neighbors, label, value, n_folds FROM means"
)

FOLD_SCORES_SQL = _FUNDING_SWEEP + (
    "\nSELECT fold, label, support, precision, recall, f1 FROM report WHERE neighbors = 5"
)

CROSS_VALIDATE_SQL = _FUNDING_SWEEP + (
    "\nSELECT metric, label, value, n_folds FROM means WHERE neighbors = 5"
)

K_SWEEP_ACCURACY_SQL = _FUNDING_SWEEP + """
SELECT neighbors::INTEGER AS neighbors, avg(acc) AS accuracy, count(*)::INTEGER AS n_folds
FROM (SELECT fold, neighbors, count_if(label = prediction)::DOUBLE / count(*)::DOUBLE AS acc FROM scored GROUP BY ALL)
GROUP BY neighbors"""

METRIC_CURVE_FILES_SQL = _FUNDING_SWEEP + "\nSELECT metric, neighbors, label, value FROM means"

RESULTS_ROUNDTRIP_SQL = HOLDOUT_PREDICTIONS_SQL

ARRIVAL_QUARANTINE_SQL = _with(
    """first_seen AS (
  SELECT source_file, line_no, min(arrived_at) AS first_arrived_at, min(line) AS line
  FROM funding_arrivals GROUP BY ALL
),
arrival_ids AS (SELECT source_file, line_no, 0::BIGINT AS id FROM first_seen)""",
    _classified_ctes("first_seen", "source_file, line_no", "arrival_ids"),
    """quarantined AS (
  SELECT c.source_file, c.line_no, c.n_fields, c.kind AS reason, s.first_arrived_at
  FROM classified c JOIN first_seen s USING (source_file, line_no)
  WHERE c.kind IN ('short', 'bad_amount', 'bad_number')
)""",
) + "\nSELECT source_file, line_no, n_fields, reason, first_arrived_at FROM quarantined"

# ---------------------------------------------------------------- specimens

SPECIMEN_BASE = """measured AS (
  SELECT specimen_id AS id, [sepal_length::DOUBLE, sepal_width::DOUBLE, petal_length::DOUBLE, petal_width::DOUBLE] AS f
  FROM specimens
  WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL AND petal_width IS NOT NULL
),
species AS (SELECT DISTINCT specimen_id AS id, species AS label FROM specimen_labels),
labelled AS (SELECT m.id, m.f, s.label FROM measured m JOIN species s USING (id))"""

ATTACH_LABELS_SQL = _with(SPECIMEN_BASE) + "\nSELECT id, f AS features, label FROM labelled"

RESTRICT_LABELS_SQL = _with(SPECIMEN_BASE) + f"\nSELECT id, label FROM labelled WHERE {_u('id', 42)} < 0.5"

_SPECIMEN_HOLDOUT = _with(SPECIMEN_BASE, holdout_ctes("labelled", 4))

SPECIMEN_HOLDOUT_REPORT_SQL = _SPECIMEN_HOLDOUT + "\nSELECT label, support, precision, recall, f1, accuracy FROM report"

SPECIMEN_NEAREST_NEIGHBORS_SQL = _SPECIMEN_HOLDOUT + "\nSELECT id, rank, neighbor_id, neighbor_label, distance FROM nn"

ALIGN_PREDICTIONS_SQL = _SPECIMEN_HOLDOUT + (
    "\nSELECT id, label, prediction, label = prediction AS correct FROM scored"
)

NEIGHBOR_CLASSIFY_SQL = _with(
    SPECIMEN_BASE,
    f"""stats AS ({_stats('labelled', 4)}),
train AS (SELECT id, {_scale_list('f', 4)} AS f, label FROM labelled, stats),
query AS (
  SELECT id, {_scale_list('f', 4)} AS f FROM measured, stats
  WHERE id NOT IN (SELECT specimen_id FROM specimen_labels)
),
pairs AS (
  SELECT q.id, t.id AS neighbor_id, t.label AS neighbor_label, {_distance('q.f', 't.f', 4)} AS distance
  FROM query q CROSS JOIN train t
),
nn AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance, neighbor_id) AS rank FROM pairs QUALIFY rank <= 5),
tally AS (SELECT id, neighbor_label AS label, count(*) AS n FROM nn GROUP BY ALL)""",
) + "\nSELECT id, label AS prediction FROM tally QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, label) = 1"

SPECIMEN_K_SWEEP_SQL = _with(SPECIMEN_BASE, sweep_ctes("labelled", 4)) + (
    "\nSELECT metric, neighbors, label, value, n_folds FROM means"
)

# ---------------------------------------------------------------- embeddings

EMBEDDING_DIMS = 64

EMBEDDING_BASE = """vectors AS (
  SELECT vec_id AS id, list_transform(embedding, lambda x: x::DOUBLE) AS f, label::INTEGER AS label
  FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
)"""

_EMBEDDING_HOLDOUT = _with(EMBEDDING_BASE, holdout_ctes("vectors", EMBEDDING_DIMS))

EMBEDDINGS_HOLDOUT_REPORT_SQL = _EMBEDDING_HOLDOUT + (
    "\nSELECT label, support, precision, recall, f1, accuracy FROM report"
)
EMBEDDINGS_HOLDOUT_PREDICTIONS_SQL = _EMBEDDING_HOLDOUT + "\nSELECT id, label, prediction FROM scored"
EMBEDDINGS_NEAREST_NEIGHBORS_SQL = _EMBEDDING_HOLDOUT + (
    "\nSELECT id, rank, neighbor_id, neighbor_label, distance FROM nn"
)
EMBEDDINGS_K_SWEEP_SQL = _with(EMBEDDING_BASE, sweep_ctes("vectors", EMBEDDING_DIMS)) + (
    "\nSELECT metric, neighbors, label, value, n_folds FROM means"
)

# ---------------------------------------------------------------- documents


def _letter_share(ch: str) -> str:
    return f"(length(text) - length(replace(text, '{ch}', '')))::DOUBLE / length(text)::DOUBLE"


LETTER_FEATURES = (
    "letters AS (SELECT doc_id, ["
    + ", ".join(_letter_share(c) for c in "aeiouh")
    + "] AS f FROM documents WHERE text IS NOT NULL AND length(text) > 0)"
)

LETTER_FEATURES_SQL = _with(LETTER_FEATURES) + "\nSELECT doc_id, f AS features FROM letters"

LANGUAGE_ROWS = """language_rows AS (
  SELECT l.doc_id AS id, l.f, d.lang AS label FROM letters l JOIN documents d USING (doc_id) WHERE d.lang IS NOT NULL
)"""

LANGUAGE_REPORT_SQL = _with(LETTER_FEATURES, LANGUAGE_ROWS, holdout_ctes("language_rows", 6)) + (
    "\nSELECT label, support, precision, recall, f1, accuracy FROM report"
)

LANGUAGE_K_SWEEP_SQL = _with(LETTER_FEATURES, LANGUAGE_ROWS, sweep_ctes("language_rows", 6)) + (
    "\nSELECT metric, neighbors, label, value, n_folds FROM means"
)


def _label_report(column: str) -> str:
    rows = f"""label_rows AS (
  SELECT l.doc_id AS id, l.f, b.{column}::INTEGER AS label FROM letters l JOIN labels b USING (doc_id)
  WHERE b.{column} IS NOT NULL
)"""
    return _with(LETTER_FEATURES, rows, holdout_ctes("label_rows", 6)) + (
        "\nSELECT label, support, precision, recall, f1, accuracy FROM report"
    )


QUALITY_REPORT_SQL = _label_report("quality")
TOXIC_REPORT_SQL = _label_report("toxic")

# ---------------------------------------------------------------- customers

CUSTOMER_FEATURES = """order_totals AS (
  SELECT o_custkey AS c_custkey, sum(o_totalprice::DECIMAL(38, 10)) AS total, count(*) AS n
  FROM orders GROUP BY o_custkey
),
customer_features AS (
  SELECT c.c_custkey, [c.c_acctbal::DOUBLE, coalesce(t.total::VARCHAR::DOUBLE, 0.0), coalesce(t.n, 0)::DOUBLE] AS f,
         c.c_mktsegment
  FROM customer c LEFT JOIN order_totals t USING (c_custkey)
  WHERE c.c_acctbal IS NOT NULL
)"""

CUSTOMER_FEATURES_SQL = _with(CUSTOMER_FEATURES) + "\nSELECT c_custkey, f AS features FROM customer_features"

SEGMENT_REPORT_SQL = _with(
    CUSTOMER_FEATURES,
    """segment_rows AS (
  SELECT c_custkey AS id, f, c_mktsegment AS label FROM customer_features WHERE c_mktsegment IS NOT NULL
)""",
    holdout_ctes("segment_rows", 3),
) + "\nSELECT label, support, precision, recall, f1, accuracy FROM report"

# ---------------------------------------------------------------- other records, distances and neighbour counts

MARKET_REPORT_SQL = _with(
    LINE_IDS,
    _classified_ctes("funding_lines", "file_name, line_no", "line_ids", (11, 18, 19, 32, 33, 20, 24, 26), 4),
    "market_rows AS (SELECT id, features AS f, label FROM classified WHERE kind = 'company')",
    holdout_ctes("market_rows", 9),
) + "\nSELECT label, support, precision, recall, f1, accuracy FROM report"

LANGUAGE_DISTANCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS distance, * FROM ("
    + _with(LETTER_FEATURES, LANGUAGE_ROWS, holdout_ctes("language_rows", 6, distance=distance))
    + "\nSELECT label, support, precision, recall, f1, accuracy FROM report)"
    for name, distance in (("euclidean", _distance), ("manhattan", _manhattan), ("cosine", _cosine))
)

SPECIMEN_TUNED_REPORT_SQL = f"""WITH chosen AS (
  SELECT neighbors FROM (
    {_with(SPECIMEN_BASE, f"tuning_rows AS (SELECT * FROM labelled WHERE {_u('id', 42)} < 0.5)", sweep_ctes("tuning_rows", 4))}
    SELECT neighbors::INTEGER AS neighbors, count_if(label = prediction) AS n FROM scored GROUP BY ALL
  ) ORDER BY n DESC, neighbors LIMIT 1
)
SELECT r.label, c.neighbors, r.support, r.precision, r.recall, r.f1, r.accuracy FROM chosen c, (
  {_with(SPECIMEN_BASE, holdout_ctes("labelled", 4, "(SELECT neighbors FROM chosen)"))}
  SELECT * FROM report
) r"""

_MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def _apart(m: str) -> str:
    span = f"nullif(s.hi_{m} - s.lo_{m}, 0)"
    return f"((a.{m} - s.lo_{m}) / {span} - (d.{m} - s.lo_{m}) / {span})"


_KNOWN = " + ".join(f"coalesce({_apart(m)} * {_apart(m)}, 0)" for m in _MEASURES)

FILL_MISSING_SQL = f"""WITH clean AS (
  SELECT specimen_id, {", ".join(f"CASE WHEN isfinite({m}) THEN {m}::DOUBLE END AS {m}" for m in _MEASURES)} FROM specimens
),
asked AS (SELECT *, {" + ".join(f"({m} IS NULL)::INTEGER" for m in _MEASURES)} AS n_filled FROM clean),
donors AS (SELECT * FROM asked WHERE n_filled = 0),
spans AS (SELECT {", ".join(f"min({m}) AS lo_{m}, max({m}) AS hi_{m}, avg({m}) AS mean_{m}" for m in _MEASURES)} FROM donors),
near AS (
  SELECT a.specimen_id, {", ".join(f"d.{m}" for m in _MEASURES)}
  FROM asked a, donors d, spans s WHERE a.n_filled BETWEEN 1 AND 3
  QUALIFY row_number() OVER (PARTITION BY a.specimen_id ORDER BY sqrt({_KNOWN}), d.specimen_id) <= 5
),
means AS (SELECT specimen_id, {", ".join(f"avg({m}) AS {m}" for m in _MEASURES)} FROM near GROUP BY ALL)
SELECT a.specimen_id, {", ".join(f"coalesce(a.{m}, n.{m}, s.mean_{m}) AS {m}" for m in _MEASURES)}, a.n_filled
FROM asked a CROSS JOIN spans s LEFT JOIN means n USING (specimen_id)"""

SEED_SPREAD_SQL = "\nUNION ALL\n".join(
    f"SELECT {42 + r} AS split_seed, {1 + r} AS sample_seed, * FROM ("
    + _with(
        FUNDING_BASE,
        f"drawn AS (SELECT id, features AS f, label FROM companies WHERE {_u('id', 1 + r)} < 0.01)",
        holdout_ctes("drawn", 6, seed=42 + r),
    )
    + """
SELECT (SELECT count(*) FROM train_raw) AS n_train, count(*) AS n_test, count_if(label = prediction)::BIGINT AS n_correct,
       count_if(label = prediction) / count(*) AS accuracy
FROM scored)"""
    for r in range(10)
)

_BASELINE_RUNS = {
    "funding_holdout_report": _FUNDING_HOLDOUT,
    "specimen_holdout_report": _SPECIMEN_HOLDOUT,
    "document_language_report": LANGUAGE_REPORT_SQL.rpartition("\nSELECT")[0],
    "document_quality_report": QUALITY_REPORT_SQL.rpartition("\nSELECT")[0],
    "document_toxic_report": TOXIC_REPORT_SQL.rpartition("\nSELECT")[0],
    "embeddings_holdout_report": _EMBEDDING_HOLDOUT,
    "customer_segment_report": SEGMENT_REPORT_SQL.rpartition("\nSELECT")[0],
}

HOLDOUT_BASELINES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, * FROM ({ctes},\n"
    + """guess AS (SELECT label FROM train_raw GROUP BY label ORDER BY count(*) DESC, label LIMIT 1)
SELECT count(*) AS n_test, count_if(s.label = prediction) / count(*) AS accuracy, any_value(g.label)::VARCHAR AS baseline_label,
       count_if(s.label = g.label) / count(*) AS baseline_accuracy, count_if(s.label = prediction) > count_if(s.label = g.label) AS beats_baseline
FROM scored s, guess g)"""
    for name, ctes in _BASELINE_RUNS.items()
)

DELIVERY_DAYS_SQL = """WITH files AS (SELECT source_file, min(arrived_at) AS first_at FROM funding_arrivals GROUP BY ALL),
marked AS (
  SELECT arrived_at, arrived_at > first_at + INTERVAL 1 HOUR AS late,
         row_number() OVER (PARTITION BY source_file, line_no ORDER BY arrived_at) = 1 AS new
  FROM funding_arrivals JOIN files USING (source_file)
)
SELECT (arrived_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_deliveries, count_if(new)::BIGINT AS n_new,
       count_if(NOT new)::BIGINT AS n_repeated, count_if(new AND late)::BIGINT AS n_late
FROM marked GROUP BY day"""
