"""Reference SQL of the jobs over recorded responses, for DuckDB.

Each constant states, in DuckDB SQL over the landing tables registered as
views under their table names, what the job of the same name returns. The
text-node rule is written for the markup the endpoint serves (tags,
text and the entities ``&amp; &lt; &gt; &quot; &#39; &nbsp;``). Jobs over
workbooks and HTML pages have no reference SQL: SQL cannot decode their
binary files and markup.
"""

from __future__ import annotations

# White space as Python's str.strip sees it, as an RE2 class.
_WS = r"[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]"

# A usable response: status 200, one JSON value, data an array of non-empty
# arrays (an empty array too). The CASE keeps JSON functions off other bodies.
_USABLE_TEST = r"""CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body)
         AND json_type(body, '$.data') = 'ARRAY'
    THEN coalesce(list_bool_and(list_transform(json_extract(body, '$.data[*]'),
              lambda r: json_type(r) = 'ARRAY' AND json_array_length(r) > 0)), true)
    ELSE false END"""

# Usable responses, one copy per response_id.
_USABLE = """
usable AS (
    SELECT DISTINCT response_id, request_id, fetched_at, body
    FROM responses
    WHERE """ + _USABLE_TEST + """
)"""

_LATEST = r"""
latest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1
)"""


def _rows(source: str) -> str:
    return rf"""
rows_{source} AS (
    SELECT response_id, request_id, fetched_at, unnest(d) AS cells, generate_subscripts(d, 1) - 1 AS row_index
    FROM (SELECT *, CAST(json_extract(body, '$.data') AS VARCHAR[][]) AS d FROM {source})
)"""


def _nodes(cell: str) -> str:
    return (f"list_transform(list_filter(regexp_split_to_array({cell}, '<[^>]*>'), lambda x: x <> ''), "
            "lambda x: replace(replace(replace(replace(replace(replace(x, '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), "
            "'&#39;', ''''), '&nbsp;', chr(160)), '&amp;', '&'))")


def _strip(value: str) -> str:
    return f"regexp_replace({value}, '^{_WS}+|{_WS}+$', '', 'g')"


def _fields(source: str) -> str:
    return rf"""
fields_{source} AS (
    SELECT response_id, request_id, fetched_at, row_index,
           {_strip(_nodes('cells[1]') + '[1]')} AS party,
           {_strip(_nodes('cells[2]') + '[2]')} AS district,
           CAST({_strip(_nodes('cells[3]') + '[2]')} AS BIGINT) AS list_position,
           {_strip(_nodes('cells[5]') + '[1]')} AS name,
           {_strip(_nodes('cells[6]') + '[1]')} AS gender
    FROM rows_{source}
)"""


_TIER = ("CASE WHEN request_id LIKE '%dprdkabko%' THEN 'DPRD KABUPATEN/KOTA' "
         "WHEN request_id LIKE '%dcs_dprprov%' THEN 'DPRD PROVINSI' ELSE 'DPR RI' END")
_GENDER = "CASE WHEN gender = 'LAKI - LAKI' THEN 'LAKI-LAKI' ELSE gender END"

_CURRENT = "WITH " + ",".join([_USABLE, _LATEST, _rows("latest"), _fields("latest")]) + r""",
raw AS (SELECT request_id, party, district, list_position, name, gender FROM fields_latest),
cand AS (SELECT upper(party) AS party, """ + _TIER + """ AS tier, district, list_position, name,
                """ + _GENDER + """ AS gender, request_id FROM raw),
groups AS (
    SELECT party, tier, regexp_replace(district, 'KOTA |KAB ', '') AS district,
           count(*) AS candidates,
           count(*) FILTER (WHERE gender = 'LAKI-LAKI') AS men,
           count(*) FILTER (WHERE gender = 'PEREMPUAN') AS women
    FROM cand GROUP BY ALL
),
quota AS (
    SELECT *, CAST(ceil(candidates * 0.3) AS DOUBLE) AS quota_required FROM groups
)
"""

RAW_CANDIDATES = _CURRENT + "SELECT request_id, party, district, list_position, name, gender FROM raw"

CANDIDATES = _CURRENT + "SELECT party, tier, district, list_position, name, gender FROM cand"

DUPLICATE_CANDIDATES = _CURRENT + """
SELECT request_id, party, district, list_position, name, gender, count(*) AS copies
FROM raw GROUP BY ALL HAVING count(*) >= 2"""

REQUEST_CANDIDATE_COUNTS = _CURRENT + """
SELECT request_id, CAST(count(DISTINCT upper(party)) AS INT) AS parties, count(*) AS candidates,
       count(*) FILTER (WHERE """ + _GENDER + """ = 'LAKI-LAKI') AS men,
       count(*) FILTER (WHERE """ + _GENDER + """ = 'PEREMPUAN') AS women,
       CAST(count(DISTINCT district) AS INT) AS labels
FROM raw GROUP BY request_id"""

GENDER_VALUE_AUDIT = _CURRENT + "SELECT tier, gender, count(*) AS candidates FROM cand GROUP BY ALL"

WOMEN_BY_POSITION = _CURRENT + """
SELECT tier, list_position, count(*) AS candidates, count(*) FILTER (WHERE gender = 'PEREMPUAN') AS women,
       count(*) FILTER (WHERE gender = 'PEREMPUAN') / count(*) AS women_share
FROM cand GROUP BY ALL"""

LIST_POSITION_CHECK = _CURRENT + """
SELECT * FROM (
    SELECT request_id, upper(party) AS party, CAST(count(*) AS INT) AS candidates,
           CAST(count(DISTINCT list_position) AS INT) AS distinct_positions,
           min(list_position) AS min_position, max(list_position) AS max_position
    FROM raw GROUP BY ALL)
WHERE NOT (distinct_positions = candidates AND min_position = 1 AND max_position = candidates)"""

LISTS_HEADED_BY_WOMEN = _CURRENT + """,
lists AS (
    SELECT request_id, upper(party) AS party, """ + _TIER + """ AS tier,
           bool_or(list_position = 1 AND """ + _GENDER + """ = 'PEREMPUAN') AS headed
    FROM raw GROUP BY ALL
)
SELECT party, tier, count(*) AS lists, count(*) FILTER (WHERE headed) AS headed_by_women,
       count(*) FILTER (WHERE headed) / count(*) AS share
FROM lists GROUP BY ALL"""

PARTY_NAME_VARIANTS = _CURRENT + """
SELECT * FROM (
    SELECT upper(party) AS party_key, CAST(count(DISTINCT party) AS INT) AS variants,
           list_sort(list(DISTINCT party)) AS spellings, count(*) AS candidates
    FROM raw GROUP BY ALL)
WHERE variants >= 2"""

MULTI_DISTRICT_CANDIDATES = _CURRENT + """,
keyed AS (
    SELECT DISTINCT regexp_replace(regexp_replace(upper(name), '""" + _WS + """+', ' ', 'g'), '^ | $', '', 'g')
               AS name_key, request_id, upper(party) AS party
    FROM raw
)
SELECT name_key, count(*) AS lists, count(DISTINCT request_id) AS requests
FROM keyed GROUP BY name_key HAVING count(*) >= 2"""

ZIPPER_RULE_CHECK = _CURRENT + """,
blocks AS (
    SELECT request_id, upper(party) AS party,
           CASE WHEN list_position >= 1 THEN (list_position - 1) // 3 END AS block,
           count(*) AS n, count(DISTINCT list_position) AS positions, bool_or(gender = 'PEREMPUAN') AS has_woman
    FROM raw GROUP BY ALL
)
SELECT request_id, party, CAST(sum(n) AS INT) AS candidates,
       CAST(count(*) FILTER (WHERE block IS NOT NULL AND positions = 3) AS INT) AS blocks,
       CAST(count(*) FILTER (WHERE block IS NOT NULL AND positions = 3 AND NOT has_woman) AS INT)
           AS blocks_without_woman
FROM blocks GROUP BY ALL"""

PARTY_QUOTA_SUMMARY = _CURRENT + """
SELECT party, tier, count(*) AS lists, count(*) FILTER (WHERE women >= quota_required) AS passing,
       count(*) FILTER (WHERE women < quota_required) AS failing,
       CAST(sum(candidates) AS BIGINT) AS candidates, CAST(sum(men) AS BIGINT) AS men,
       CAST(sum(women) AS BIGINT) AS women
FROM quota GROUP BY ALL"""

QUOTA_SHORTFALL = _CURRENT + """
SELECT party, tier, count(*) AS failing, CAST(sum(quota_required - women) AS BIGINT) AS women_missing
FROM quota WHERE women < quota_required GROUP BY ALL"""

LIST_SIZE_DISTRIBUTION = _CURRENT + """
SELECT tier, CAST(candidates AS INT) AS candidates, count(*) AS lists FROM quota GROUP BY ALL"""

QUOTA_SHARE_SCENARIOS = _CURRENT + """,
shares AS (SELECT unnest([0.25, 0.30, 0.35, 0.40, 0.50]::DECIMAL(3,2)[]) AS share)
SELECT tier, CAST(share AS DOUBLE) AS share, count(*) AS lists,
       count(*) FILTER (WHERE women >= ceil(candidates * share)) AS passing
FROM groups, shares GROUP BY ALL"""

TOP_PARTIES_BY_QUOTA_RATE = _CURRENT + """,
summary AS (
    SELECT party, tier, count(*) AS lists, count(*) FILTER (WHERE women >= quota_required) AS passing
    FROM quota GROUP BY ALL
)
SELECT * FROM (
    SELECT tier, CAST(row_number() OVER (PARTITION BY tier ORDER BY passing / lists DESC, lists DESC, party)
                      AS INT) AS rank,
           party, lists, passing, passing / lists AS pass_rate
    FROM summary)
WHERE rank <= 3"""

_ALL = "WITH " + ",".join([_USABLE, _rows("usable")])

PAYLOAD_ROWS = _ALL + """
SELECT response_id, request_id, CAST(row_index AS INT) AS row_index, cells FROM rows_usable"""

HTML_TEXT_NODES = _ALL + """,
cells AS (
    SELECT response_id, row_index, unnest(cells) AS cell, generate_subscripts(cells, 1) - 1 AS cell_index
    FROM rows_usable
),
nodes AS (
    SELECT response_id, row_index, cell_index, """ + _nodes("cell") + """ AS n FROM cells
)
SELECT response_id, CAST(row_index AS INT) AS row_index, CAST(cell_index AS INT) AS cell_index,
       CAST(generate_subscripts(n, 1) - 1 AS INT) AS node_index, unnest(n) AS node
FROM nodes"""

CURRENT_RESPONSES = "WITH " + ",".join([_USABLE, _LATEST]) + """
SELECT request_id, response_id, fetched_at, CAST(json_array_length(body, '$.data') AS INT) AS rows FROM latest"""

_OUTCOME = r"""
classified AS (
    SELECT DISTINCT response_id, request_id, fetched_at, status, body,
        CASE WHEN status IS NULL THEN 'no_response'
             WHEN status <> 200 THEN 'not_ok'
             WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
             WHEN coalesce(json_type(body, '$.data'), 'NULL') <> 'ARRAY' THEN 'no_data'
             WHEN NOT coalesce(list_bool_and(list_transform(json_extract(body, '$.data[*]'),
                      lambda r: json_type(r) = 'ARRAY' AND json_array_length(r) > 0)), true) THEN 'spoiled'
             WHEN json_array_length(body, '$.data') = 0 THEN 'empty'
             ELSE 'usable' END AS basic
    FROM responses
)"""

RESPONSE_OUTCOMES = "WITH " + _OUTCOME + """,
checked AS (
    SELECT response_id, unnest(CAST(json_extract(body, '$.data') AS VARCHAR[][])) AS cells
    FROM classified WHERE basic = 'usable'
),
bad AS (
    SELECT DISTINCT response_id FROM checked
    WHERE len(cells) < 6
       OR """ + _nodes("cells[1]") + """[1] IS NULL OR """ + _nodes("cells[2]") + """[2] IS NULL
       OR """ + _nodes("cells[3]") + """[2] IS NULL OR """ + _nodes("cells[5]") + """[1] IS NULL
       OR """ + _nodes("cells[6]") + """[1] IS NULL
       OR NOT regexp_matches(""" + _nodes("cells[3]") + """[2], '^""" + _WS + """*[+-]?[0-9]+""" + _WS + """*$')
)
SELECT c.response_id, c.request_id, c.fetched_at,
       CASE WHEN b.response_id IS NOT NULL THEN 'malformed' ELSE c.basic END AS outcome
FROM classified c LEFT JOIN bad b USING (response_id)"""

_INDEX = """
idx AS (
    SELECT DISTINCT response_id, request_id, fetched_at, recorded_at, """ + _USABLE_TEST + """ AS usable
    FROM responses
),
dated AS (
    SELECT *, CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS day,
           coalesce(usable, false) AS ok FROM idx
)"""

DAILY_CRAWL_SUMMARY = "WITH " + _INDEX + """
SELECT day, count(*) AS attempts, count(*) FILTER (WHERE ok) AS usable, count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) FILTER (WHERE ok) AS requests_ok
FROM dated GROUP BY day"""

LATE_RESPONSE_AUDIT = "WITH " + _INDEX + """
SELECT day, count(*) AS responses,
       count(*) FILTER (WHERE epoch_us(recorded_at) - epoch_us(fetched_at) > 3600000000) AS late,
       CAST(floor(max(epoch_us(recorded_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM dated GROUP BY day"""

RESPONSE_RETRY_STATS = "WITH " + _INDEX + """
SELECT request_id, count(*) AS attempts, count(*) FILTER (WHERE ok) AS usable,
       count(*) FILTER (WHERE NOT ok) AS failed,
       min(fetched_at) FILTER (WHERE ok) AS first_usable_at, max(fetched_at) FILTER (WHERE ok) AS last_usable_at,
       max(fetched_at) AS last_attempt_at
FROM dated GROUP BY request_id"""

EMPTY_LATEST_RESPONSES = "WITH " + ",".join([_USABLE, _LATEST]) + """
SELECT l.request_id, l.fetched_at,
       EXISTS (SELECT 1 FROM usable u WHERE u.request_id = l.request_id
               AND json_array_length(u.body, '$.data') > 0) AS had_rows_before
FROM latest l WHERE json_array_length(l.body, '$.data') = 0"""

CANDIDATE_LIST_CHANGES = "WITH " + ",".join([_USABLE, _rows("usable"), _fields("usable")]) + """,
ordered AS (
    SELECT response_id, request_id, fetched_at,
           lag(response_id) OVER (PARTITION BY request_id ORDER BY fetched_at, response_id) AS previous_id
    FROM usable
),
sets AS (SELECT DISTINCT response_id, party, list_position, name, gender FROM fields_usable),
added AS (
    SELECT o.request_id, o.response_id, o.fetched_at, 'added' AS change, s.party, s.list_position, s.name, s.gender
    FROM ordered o JOIN sets s ON s.response_id = o.response_id
    WHERE o.previous_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM sets p WHERE p.response_id = o.previous_id AND p.party = s.party
          AND p.list_position = s.list_position AND p.name = s.name AND p.gender = s.gender)
),
removed AS (
    SELECT o.request_id, o.response_id, o.fetched_at, 'removed' AS change, p.party, p.list_position, p.name, p.gender
    FROM ordered o JOIN sets p ON p.response_id = o.previous_id
    WHERE NOT EXISTS (
        SELECT 1 FROM sets s WHERE s.response_id = o.response_id AND p.party = s.party
          AND p.list_position = s.list_position AND p.name = s.name AND p.gender = s.gender)
)
SELECT * FROM added UNION ALL SELECT * FROM removed"""

QUOTA_STATUS_HISTORY = "WITH " + _USABLE + """,
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-08-19', DATE '2023-10-03', INTERVAL 1 DAY) t(d)),
known AS (
    SELECT days.day, u.* FROM days JOIN usable u
      ON CAST(make_timestamp(epoch_us(u.fetched_at)) AS DATE) <= days.day
    QUALIFY row_number() OVER (PARTITION BY days.day, u.request_id
                               ORDER BY u.fetched_at DESC, u.response_id DESC) = 1
),
""" + _rows("known").lstrip().replace("SELECT response_id,", "SELECT day, response_id,") + """,
""" + _fields("known").lstrip().replace("SELECT response_id,", "SELECT day, response_id,") + """,
groups AS (
    SELECT day, upper(party) AS party, """ + _TIER + """ AS tier,
           regexp_replace(district, 'KOTA |KAB ', '') AS district,
           count(*) AS candidates, count(*) FILTER (WHERE gender = 'PEREMPUAN') AS women
    FROM fields_known GROUP BY ALL
)
SELECT day, tier, count(*) AS lists, count(*) FILTER (WHERE women >= ceil(candidates * 0.3)) AS passing
FROM groups GROUP BY ALL"""


def oracle_queries() -> dict[str, str]:
    """Job name to reference SQL."""
    return {
        "raw_candidates": RAW_CANDIDATES,
        "candidates": CANDIDATES,
        "duplicate_candidates": DUPLICATE_CANDIDATES,
        "request_candidate_counts": REQUEST_CANDIDATE_COUNTS,
        "gender_value_audit": GENDER_VALUE_AUDIT,
        "women_by_position": WOMEN_BY_POSITION,
        "list_position_check": LIST_POSITION_CHECK,
        "lists_headed_by_women": LISTS_HEADED_BY_WOMEN,
        "party_name_variants": PARTY_NAME_VARIANTS,
        "multi_district_candidates": MULTI_DISTRICT_CANDIDATES,
        "zipper_rule_check": ZIPPER_RULE_CHECK,
        "party_quota_summary": PARTY_QUOTA_SUMMARY,
        "quota_shortfall": QUOTA_SHORTFALL,
        "list_size_distribution": LIST_SIZE_DISTRIBUTION,
        "quota_share_scenarios": QUOTA_SHARE_SCENARIOS,
        "top_parties_by_quota_rate": TOP_PARTIES_BY_QUOTA_RATE,
        "payload_rows": PAYLOAD_ROWS,
        "html_text_nodes": HTML_TEXT_NODES,
        "current_responses": CURRENT_RESPONSES,
        "response_outcomes": RESPONSE_OUTCOMES,
        "daily_crawl_summary": DAILY_CRAWL_SUMMARY,
        "late_response_audit": LATE_RESPONSE_AUDIT,
        "response_retry_stats": RESPONSE_RETRY_STATS,
        "empty_latest_responses": EMPTY_LATEST_RESPONSES,
        "candidate_list_changes": CANDIDATE_LIST_CHANGES,
        "quota_status_history": QUOTA_STATUS_HISTORY,
    }
