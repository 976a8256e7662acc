"""Reference SQL for the queries, for DuckDB over the same tables.

Each statement says in plain SQL what the Spark job of the same name
returns, with the tables registered as views under their names.  The
frequent-itemset statements walk levels explicitly: a k-itemset is counted
in a basket only when its (k-1)-prefix is frequent, which finds every
frequent itemset; a guard raises an error if itemsets were still frequent at
the deepest level spelled out, so an answer is never silently cut short.
"""

from __future__ import annotations

# Unicode white space (U+0009-000D, U+001C-001F, U+0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000) as a DuckDB
# string expression, and as an RE2 class for runs of it.
WS = (
    "(chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)"
    "||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)"
    "||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)"
    "||chr(8239)||chr(8287)||chr(12288))"
)
WS_RUN = (
    r"[\x{9}-\x{D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}]+"
)

# Deepest itemset size spelled out by the level walk.
DEPTH = 10


def _lines_items(split: str, group: str = "0") -> str:
    """``bi(g, bid, item)``: distinct stripped non-empty items of basket_lines."""
    return f"""bi AS (
    SELECT DISTINCT {group} AS g, line_id AS bid, trim(f, {WS}) AS item
    FROM basket_lines, unnest({split}) AS t(f)
    WHERE trim(f, {WS}) <> ''
)"""


COMMA_SPLIT = "string_split(value, ',')"
WHITESPACE_SPLIT = f"regexp_split_to_array(value, '{WS_RUN}')"

RECORD_ITEMS = f"""rec AS (SELECT row_number() OVER () AS bid, items FROM basket_records),
bi AS (
    SELECT DISTINCT 0 AS g, bid, trim(f, {WS}) AS item
    FROM rec, unnest(items) AS t(f)
    WHERE f IS NOT NULL AND trim(f, {WS}) <> ''
)"""


def _feature_items(with_target: bool) -> str:
    target = (
        f"""UNION ALL
    SELECT 0 AS g, bid, trim('target_' || target, {WS}) AS item FROM fr WHERE target IS NOT NULL"""
        if with_target
        else ""
    )
    return f"""fr AS (SELECT row_number() OVER () AS bid, * FROM feature_rows),
fl AS (UNPIVOT fr ON COLUMNS('^feat_') INTO NAME name VALUE v),
bi0 AS (
    SELECT 0 AS g, bid, name AS item FROM fl WHERE v > 0 AND NOT isnan(v)
    {target}
),
bi AS (SELECT DISTINCT g, bid, item FROM bi0 WHERE item <> '')"""


def _thresholds(support: str, floor: int | None = None) -> str:
    """``th(g, n, t)`` from ``bi``; ``support`` is a SQL double."""
    t = f"CAST(CASE WHEN {support} <= 1 THEN ceil(CAST({support} AS DOUBLE) * n) ELSE ceil({support}) END AS BIGINT)"
    if floor is not None:
        t = f"greatest({t}, {floor})"
    return f"""nb AS (SELECT g, count(DISTINCT bid) AS n FROM bi GROUP BY g),
th AS (SELECT g, n, {t} AS t FROM nb)"""


def _levels(depth: int = DEPTH) -> str:
    """``fi(g, s, c)``: every frequent itemset, from ``bi`` and ``th``."""
    parts = [
        """c1 AS (SELECT g, item, count(*) AS c FROM bi GROUP BY g, item),
l1 AS (SELECT c1.g, [c1.item] AS s, c1.c FROM c1 JOIN th USING (g) WHERE c1.c >= th.t),
e AS (SELECT bi.g, bi.bid, bi.item FROM bi JOIN l1 ON l1.g = bi.g AND l1.s = [bi.item]),
v1 AS (SELECT g, bid, [item] AS s, item AS last FROM e)"""
    ]
    for k in range(2, depth + 1):
        parts.append(
            f"""w{k} AS (
    SELECT w.g, w.bid, list_append(w.s, e.item) AS s, e.item AS last
    FROM v{k - 1} w JOIN e ON e.g = w.g AND e.bid = w.bid AND e.item > w.last
),
l{k} AS (
    SELECT x.g, x.s, x.c FROM (SELECT g, s, count(*) AS c FROM w{k} GROUP BY g, s) x
    JOIN th USING (g) WHERE x.c >= th.t
),
v{k} AS (SELECT w.* FROM w{k} w SEMI JOIN l{k} ON l{k}.g = w.g AND l{k}.s = w.s)"""
        )
    union = "\n    UNION ALL ".join(f"SELECT g, s, c FROM l{k}" for k in range(1, depth + 1))
    parts.append(
        f"""fi AS (
    SELECT g, s, c FROM ({union})
    WHERE (SELECT CASE WHEN count(*) > 0 THEN error('itemsets deeper than {depth} items') ELSE true END FROM l{depth})
)"""
    )
    return ",\n".join(parts)


def _itemsets(items_cte: str, support: str, floor: int | None = None) -> str:
    return ",\n".join([items_cte, _thresholds(support, floor), _levels()])


def _rules_cte(confidence: str) -> str:
    """``ru(g, a, b, conf, c, sup)`` from ``fi`` and ``th``."""
    return f"""sp AS (SELECT g, s, c, unnest(range(1, (1 << len(s)) - 1)) AS m FROM fi WHERE len(s) >= 2),
sx AS (
    SELECT g, s, c,
        list_filter(s, lambda x, i: (m >> (i - 1)) & 1 = 1) AS a,
        list_filter(s, lambda x, i: (m >> (i - 1)) & 1 = 0) AS b
    FROM sp
),
ru AS (
    SELECT sx.g, sx.a, sx.b,
        (CAST(sx.c AS DOUBLE) / th.n) / (CAST(fa.c AS DOUBLE) / th.n) AS conf,
        sx.c, CAST(sx.c AS DOUBLE) / th.n AS sup
    FROM sx JOIN fi fa ON fa.g = sx.g AND fa.s = sx.a JOIN th ON th.g = sx.g
    WHERE (CAST(sx.c AS DOUBLE) / th.n) / (CAST(fa.c AS DOUBLE) / th.n) >= {confidence}
)"""


def _itemset_rows(body: str) -> str:
    return f"""WITH {body}
SELECT fi.s AS itemset, CAST(fi.c AS BIGINT) AS support_count, CAST(fi.c AS DOUBLE) / th.n AS support
FROM fi JOIN th USING (g)"""


def _rule_rows(body: str, confidence: str, where: str = "") -> str:
    return f"""WITH {body},
{_rules_cte(confidence)}
SELECT a AS antecedent, b AS consequent, conf AS confidence, CAST(c AS BIGINT) AS support_count, sup AS support
FROM ru {where}"""


def _itemset_lines(body: str) -> str:
    return f"""WITH {body}
SELECT CAST(row_number() OVER (ORDER BY len(fi.s), fi.s) AS BIGINT) AS position,
    array_to_string(fi.s, ',') || chr(9) || 'count=' || fi.c || chr(9) || 'support='
        || printf('%.6f', CAST(fi.c AS DOUBLE) / th.n) AS line
FROM fi JOIN th USING (g)"""


def _rule_lines(body: str, confidence: str) -> str:
    return f"""WITH {body},
{_rules_cte(confidence)}
SELECT CAST(row_number() OVER (ORDER BY len(a) + len(b), a, b) AS BIGINT) AS position,
    array_to_string(a, ',') || ' -> ' || array_to_string(b, ',') || chr(9) || 'confidence='
        || printf('%.6f', conf) || chr(9) || 'support_count=' || c || chr(9) || 'support='
        || printf('%.6f', sup) AS line
FROM ru"""


LINES_3PCT = _itemsets(_lines_items(COMMA_SPLIT), "0.03")
LINES_1PCT = _itemsets(_lines_items(COMMA_SPLIT), "0.01")

CLEAN_BASKETS = f"""WITH {_lines_items(COMMA_SPLIT)}
SELECT bid AS line_id, list_sort(list(item)) AS items FROM bi GROUP BY bid"""

PARSE_WHITESPACE_BASKETS = f"""WITH {_lines_items(WHITESPACE_SPLIT)}
SELECT bid AS line_id, list_sort(list(item)) AS items FROM bi GROUP BY bid"""

RESOLVE_BASKET_COLUMN = f"""WITH rec AS (SELECT row_number() OVER () AS bid, transaction_id, items FROM basket_records),
it AS (
    SELECT DISTINCT bid, trim(f, {WS}) AS item
    FROM rec, unnest(items) AS t(f)
    WHERE f IS NOT NULL AND trim(f, {WS}) <> ''
)
SELECT any_value(rec.transaction_id) AS transaction_id, list_sort(list(it.item)) AS items
FROM it JOIN rec USING (bid) GROUP BY bid"""

FREQUENT_ITEMS = f"""WITH {_lines_items(COMMA_SPLIT)}, {_thresholds('0.01')}
SELECT item, count(*) AS support_count, count(*) / any_value(th.n) AS support
FROM bi JOIN th USING (g) GROUP BY item HAVING count(*) >= any_value(th.t)"""

ITEM_FREQUENCY_RANK = f"""WITH {_lines_items(COMMA_SPLIT)}, {_thresholds('0.01')},
fq AS (SELECT item, count(*) AS c FROM bi JOIN th USING (g) GROUP BY item HAVING count(*) >= any_value(th.t))
SELECT item, CAST(row_number() OVER (ORDER BY c DESC, item) - 1 AS INTEGER) AS rank, c AS support_count FROM fq"""

VERTICAL_TIDSETS = f"""WITH {_lines_items(COMMA_SPLIT)}, {_thresholds('0.03')},
fq AS (SELECT item FROM bi JOIN th USING (g) GROUP BY item HAVING count(*) >= any_value(th.t))
SELECT item, CAST(bid // 32768 AS BIGINT) AS block, list_sort(list(bid)) AS line_ids
FROM bi SEMI JOIN fq USING (item) GROUP BY item, bid // 32768"""

FREQUENT_PAIRS = f"""WITH {_lines_items(COMMA_SPLIT)}, {_thresholds('0.01')}
SELECT x.item AS item_a, y.item AS item_b, count(*) AS support_count, count(*) / any_value(th.n) AS support
FROM bi x JOIN bi y ON x.bid = y.bid AND x.item < y.item JOIN th ON th.g = x.g
GROUP BY x.item, y.item HAVING count(*) >= any_value(th.t)"""

VALIDATE_REQUESTS = """SELECT request_id,
    failed IS NULL AS is_valid, failed
FROM (
    SELECT request_id,
        CASE
            WHEN algorithm IS NULL OR lower(algorithm) NOT IN ('dapriori', 'datid', 'declat') THEN 'algorithm'
            WHEN min_support IS NULL OR isnan(min_support) OR min_support <= 0 THEN 'min_support'
            WHEN lower(mode) NOT IN ('itemsets', 'rules') THEN 'mode'
            WHEN lower(mode) = 'rules' AND (min_confidence IS NULL OR isnan(min_confidence)
                OR min_confidence < 0 OR min_confidence > 1) THEN 'min_confidence'
            WHEN delimiter = '' THEN 'delimiter'
        END AS failed
    FROM mining_requests
)"""

RULES_UNFILTERED = _rule_rows(LINES_3PCT, "0.0")

APRIORI_ITEMSETS_JOB = _itemset_lines(LINES_3PCT)
APRIORI_ITEMSETS_WHITESPACE_JOB = _itemset_lines(_itemsets(_lines_items(WHITESPACE_SPLIT), "0.03"))
RULES_JOB = _rule_lines(LINES_3PCT, "0.5")

_LABELLED_10PCT = _itemsets(_feature_items(True), "0.1")

ITEMSETS_FROM_FEATURES = _itemset_rows(_itemsets(_feature_items(False), "0.1"))
ITEMSETS_FROM_FEATURES_LABELLED = _itemset_rows(_LABELLED_10PCT)
RULES_FROM_FEATURES_LABELLED = _rule_rows(_LABELLED_10PCT, "0.7")
CLASS_RULES_FROM_FEATURES = _rule_rows(
    _LABELLED_10PCT,
    "0.5",
    "WHERE len(b) = 1 AND starts_with(b[1], 'target_') AND NOT list_bool_or(list_transform(a, lambda x: starts_with(x, 'target_')))",
)

FEATURES_TO_BASKET_TEXT = """WITH fr AS (SELECT row_number() OVER () AS bid, * FROM feature_rows),
fl AS (UNPIVOT fr ON COLUMNS('^feat_') INTO NAME name VALUE v),
it AS (SELECT bid, string_agg(name, ',' ORDER BY CAST(substr(name, 6) AS INTEGER)) AS value
    FROM fl WHERE v > 0 AND NOT isnan(v) GROUP BY bid)
SELECT coalesce(it.value, '') AS value FROM fr LEFT JOIN it USING (bid)"""

FEATURES_TO_BASKET_TEXT_LABELLED = """WITH fr AS (SELECT row_number() OVER () AS bid, * FROM feature_rows),
fl AS (UNPIVOT fr ON COLUMNS('^feat_') INTO NAME name VALUE v),
it AS (SELECT bid, list(name ORDER BY CAST(substr(name, 6) AS INTEGER)) AS names
    FROM fl WHERE v > 0 AND NOT isnan(v) GROUP BY bid)
SELECT array_to_string(
    list_concat(coalesce(it.names, []), CASE WHEN fr.target IS NULL THEN [] ELSE ['target_' || fr.target] END), ','
) AS value
FROM fr LEFT JOIN it USING (bid)"""

_RECORDS_3PCT = _itemsets(RECORD_ITEMS, "0.03")
ITEMSETS_FROM_RECORDS = _itemset_rows(_RECORDS_3PCT)
RULES_FROM_RECORDS = _rule_rows(_RECORDS_3PCT, "0.5")

_STORE = _itemsets(_lines_items(COMMA_SPLIT, "store_code"), "0.03", floor=100)
ITEMSETS_PER_STORE = f"""WITH {_STORE}
SELECT fi.g AS store_code, fi.s AS itemset, CAST(fi.c AS BIGINT) AS support_count, CAST(fi.c AS DOUBLE) / th.n AS support
FROM fi JOIN th USING (g)"""

RULES_PER_STORE = f"""WITH {_STORE},
{_rules_cte('0.5')}
SELECT g AS store_code, a AS antecedent, b AS consequent, conf AS confidence, CAST(c AS BIGINT) AS support_count, sup AS support
FROM ru"""

_DAY = _itemsets(
    _lines_items(COMMA_SPLIT, "CAST(regexp_extract(file_name, 'd=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)"),
    "0.03",
    floor=100,
)
ITEMSETS_PER_SALE_DAY = f"""WITH {_DAY}
SELECT fi.g AS sale_date, fi.s AS itemset, CAST(fi.c AS BIGINT) AS support_count, CAST(fi.c AS DOUBLE) / th.n AS support
FROM fi JOIN th USING (g)"""

ITEMSET_LEVEL_SUMMARY = f"""WITH {LINES_1PCT}
SELECT CAST(len(s) AS INTEGER) AS size, count(*) AS itemsets, CAST(max(c) AS BIGINT) AS max_support_count
FROM fi GROUP BY len(s)"""

TOP_RULES_PER_ANTECEDENT = f"""WITH {LINES_1PCT},
{_rules_cte('0.2')},
r1 AS (SELECT a[1] AS item, b AS consequent, conf, c FROM ru WHERE len(a) = 1)
SELECT item, CAST(rk AS INTEGER) AS rank, consequent, conf AS confidence, CAST(c AS BIGINT) AS support_count
FROM (SELECT *, row_number() OVER (PARTITION BY item ORDER BY conf DESC, c DESC, consequent) AS rk FROM r1)
WHERE rk <= 5"""

RULES_FROM_IMPORTED_ITEMSETS = f"""WITH im AS (
    SELECT row_number() OVER () AS rid, itemset, support_count, support FROM imported_itemsets
),
el AS (
    SELECT DISTINCT rid, trim(f, {WS}) AS item FROM im, unnest(itemset) AS t(f)
    WHERE f IS NOT NULL AND trim(f, {WS}) <> ''
),
nz AS (
    SELECT im.rid, coalesce(list_sort(x.items), []) AS s, im.support_count AS c, im.support AS sup
    FROM im LEFT JOIN (SELECT rid, list(item) AS items FROM el GROUP BY rid) x USING (rid)
),
lk AS (SELECT s, max(sup) AS sup FROM nz GROUP BY s),
sp AS (SELECT rid, s, c, sup, unnest(range(1, (1 << len(s)) - 1)) AS m FROM nz WHERE len(s) >= 2),
sx AS (
    SELECT rid, s, c, sup, m,
        list_filter(s, lambda x, i: (m >> (i - 1)) & 1 = 1) AS a,
        list_filter(s, lambda x, i: (m >> (i - 1)) & 1 = 0) AS b
    FROM sp
)
SELECT sx.a AS antecedent, sx.b AS consequent, sx.sup / lk.sup AS confidence,
    CAST(sx.c AS BIGINT) AS support_count, sx.sup AS support
FROM sx JOIN lk ON lk.s = sx.a
WHERE lk.sup > 0 AND sx.sup / lk.sup >= 0.6"""


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text."""
    return {
        "clean_baskets": CLEAN_BASKETS,
        "parse_whitespace_baskets": PARSE_WHITESPACE_BASKETS,
        "resolve_basket_column": RESOLVE_BASKET_COLUMN,
        "frequent_items": FREQUENT_ITEMS,
        "item_frequency_rank": ITEM_FREQUENCY_RANK,
        "vertical_tidsets": VERTICAL_TIDSETS,
        "frequent_pairs": FREQUENT_PAIRS,
        "rules_unfiltered": RULES_UNFILTERED,
        "apriori_itemsets_job": APRIORI_ITEMSETS_JOB,
        "apriori_tid_itemsets_job": APRIORI_ITEMSETS_JOB,
        "eclat_itemsets_job": APRIORI_ITEMSETS_JOB,
        "apriori_itemsets_whitespace_job": APRIORI_ITEMSETS_WHITESPACE_JOB,
        "rules_job": RULES_JOB,
        "rules_job_datid": RULES_JOB,
        "rules_job_declat": RULES_JOB,
        "features_to_basket_text": FEATURES_TO_BASKET_TEXT,
        "features_to_basket_text_labelled": FEATURES_TO_BASKET_TEXT_LABELLED,
        "itemsets_from_features": ITEMSETS_FROM_FEATURES,
        "itemsets_from_features_labelled": ITEMSETS_FROM_FEATURES_LABELLED,
        "rules_from_features_labelled": RULES_FROM_FEATURES_LABELLED,
        "class_rules_from_features": CLASS_RULES_FROM_FEATURES,
        "itemsets_from_records": ITEMSETS_FROM_RECORDS,
        "rules_from_records": RULES_FROM_RECORDS,
        "itemsets_per_store": ITEMSETS_PER_STORE,
        "rules_per_store": RULES_PER_STORE,
        "itemsets_per_sale_day": ITEMSETS_PER_SALE_DAY,
        "itemset_level_summary": ITEMSET_LEVEL_SUMMARY,
        "top_rules_per_antecedent": TOP_RULES_PER_ANTECEDENT,
        "rules_from_imported_itemsets": RULES_FROM_IMPORTED_ITEMSETS,
    }
