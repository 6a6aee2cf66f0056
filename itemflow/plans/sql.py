"""Reference SQL of the jobs, in DuckDB's dialect, over the tables registered as views.

Each statement states what a job returns, as an independent check of the
Spark plans: the tests run both on the same tables and compare the rows.
Jobs whose output holds fresh random ids or has no fixed content have none.
"""

from __future__ import annotations

STAMP = "strftime({ts} + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S')"

# The clock of reproducible runs, stamped in the store's local time.
RUN_STAMP = "'2024-02-01 08:00:00'"

ITEM = "item_id, name, image, status, created_at, updated_at"


def _member(field: str, keys: str = "ks", values: str = "vs") -> str:
    """JSON value of the last member ``field`` of an object given as key and value lists."""
    pos = f"coalesce(list_position({keys}, '{field}'), 0)"
    return (
        f"CASE WHEN {pos} > 0 THEN {values}[len({keys}) + 1 - list_position(list_reverse({keys}), '{field}')] END"
    )


def _error(field: str, v: str, required: bool = True) -> str:
    missing = f"'{field}:missing'" if required else "NULL"
    return (
        f"CASE WHEN {v} IS NULL THEN {missing} WHEN json_type({v}) = 'NULL' THEN '{field}:null' "
        f"WHEN json_type({v}) IN ('OBJECT', 'ARRAY') THEN '{field}:type' END"
    )


def _text(v: str) -> str:
    return (
        f"CASE json_type({v}) WHEN 'VARCHAR' THEN json_extract_string({v}, '$') "
        f"WHEN 'BOOLEAN' THEN CASE WHEN {v}::VARCHAR = 'true' THEN 'True' ELSE 'False' END "
        f"ELSE {v}::VARCHAR END"
    )


def _object_lists(body: str) -> str:
    return (
        f"CASE WHEN json_valid({body}) THEN (CASE WHEN json_type({body}) = 'OBJECT' THEN json_keys({body}) END) END AS ks, "
        f"CASE WHEN json_valid({body}) THEN (CASE WHEN json_type({body}) = 'OBJECT' THEN json_extract({body}, '$.*') END) END AS vs"
    )


# Distinct patch requests, each with its parsed status and errors.
VALIDATED_PATCHES = f"""
dp AS (SELECT seq, any_value(ts) AS ts, any_value(item_id) AS item_id, any_value(body) AS body
       FROM status_patches GROUP BY seq),
pj AS (SELECT seq, ts, item_id, {_object_lists('body')} FROM dp),
pm AS (SELECT seq, ts, item_id, ks IS NOT NULL AS is_obj, {_member('status')} AS v FROM pj),
pv AS (SELECT seq, ts, item_id,
              CASE WHEN NOT is_obj THEN ['body:malformed']
                   WHEN {_error('status', 'v')} IS NOT NULL THEN [{_error('status', 'v')}]
                   ELSE []::VARCHAR[] END AS errors,
              CASE WHEN is_obj AND {_error('status', 'v')} IS NULL THEN {_text('v')} END AS status
       FROM pm),
valid AS (SELECT seq, ts, item_id, status FROM pv WHERE len(errors) = 0),
latest AS (SELECT item_id, seq, ts, status FROM valid
           QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY seq DESC) = 1),
patched AS (SELECT a.item_id, a.name, a.image,
                   CASE WHEN l.seq IS NOT NULL THEN l.status ELSE a.status END AS status,
                   a.created_at,
                   CASE WHEN l.seq IS NOT NULL THEN {STAMP.format(ts='l.ts')} ELSE a.updated_at END AS updated_at
            FROM assets a LEFT JOIN latest l USING (item_id))
"""

BODY_FIELDS = ("name", "image", "status", "created_at", "updated_at", "item_id")

_body_values = ", ".join(f"{_member(f)} AS v_{f}" for f in BODY_FIELDS)
_body_errors = ", ".join(_error(f, f"v_{f}", f != "item_id") for f in BODY_FIELDS)

# Distinct create bodies, each parsed into the six columns and its errors.
VALIDATED_BODIES = f"""
db AS (SELECT seq, any_value(ts) AS ts, any_value(body) AS body FROM asset_bodies GROUP BY seq),
bj AS (SELECT seq, ts, {_object_lists('body')} FROM db),
bm AS (SELECT seq, ts, ks IS NOT NULL AS is_obj, {_body_values} FROM bj),
be AS (SELECT seq, ts, is_obj, {', '.join('v_' + f for f in BODY_FIELDS)},
              CASE WHEN NOT is_obj THEN ['body:malformed']
                   ELSE list_filter([{_body_errors}], lambda x: x IS NOT NULL) END AS errors
       FROM bm),
bv AS (SELECT seq, ts,
              {', '.join(f"CASE WHEN len(errors) = 0 AND v_{f} IS NOT NULL THEN {_text('v_' + f)} END AS {f}" for f in BODY_FIELDS)},
              errors
       FROM be)
"""

# Every bulk request of every distinct file, flattened, with its errors.
PUT_REQUESTS = """
files AS (SELECT file_name, any_value(content) AS content FROM bulk_loads GROUP BY file_name),
fj AS (SELECT file_name,
              CASE WHEN json_valid(content) THEN (CASE WHEN json_type(content) = 'OBJECT' THEN json_keys(content) END) END AS ks,
              CASE WHEN json_valid(content) THEN (CASE WHEN json_type(content) = 'OBJECT' THEN json_extract(content, '$.*') END) END AS vs
       FROM files),
fok AS (SELECT file_name, ks, vs,
               ks IS NOT NULL AND len(list_filter(vs, lambda x: json_type(x) <> 'ARRAY')) = 0 AS ok
        FROM fj),
tabs AS (SELECT file_name, unnest(ks) AS table_name, unnest(vs) AS reqs FROM fok WHERE ok),
reqs AS (SELECT file_name, table_name,
                unnest(generate_series(0, json_array_length(reqs)::BIGINT - 1)) AS position,
                unnest(json_extract(reqs, '$[*]')) AS req
         FROM tabs WHERE json_array_length(reqs) > 0),
rq AS (SELECT file_name, table_name, position, json_keys(req)[1] AS request,
              json_extract(req, '$.PutRequest.Item') AS item
       FROM reqs),
ra AS (SELECT file_name, table_name, position, request, item,
              CASE WHEN item IS NOT NULL AND json_type(item) = 'OBJECT' THEN json_keys(item) END AS aks,
              CASE WHEN item IS NOT NULL AND json_type(item) = 'OBJECT' THEN json_extract(item, '$.*') END AS avs
       FROM rq),
rt AS (SELECT *,
              list_transform(avs, lambda x: CASE WHEN json_type(x) = 'OBJECT' AND len(json_keys(x)) = 1
                                             AND json_keys(x)[1] = 'S' THEN json_extract_string(x, '$.S') END) AS svals,
              list_transform(avs, lambda x: json_type(x) = 'OBJECT' AND len(json_keys(x)) = 1 AND json_keys(x)[1] = 'S') AS sok
       FROM ra),
pr AS (SELECT file_name, table_name, position, request,
              {values},
              CASE WHEN request = 'PutRequest' THEN
                   list_concat(
                     CASE WHEN coalesce(list_position(aks, 'item_id'), 0) = 0 THEN ['item_id:missing'] ELSE []::VARCHAR[] END,
                     coalesce(list_transform(list_filter(list_zip(aks, sok), lambda z: NOT z[2]), lambda z: z[1] || ':tag'), []::VARCHAR[]))
                   ELSE ['request:' || coalesce(request, '')] END AS errors
       FROM rt),
put_requests AS (
  SELECT * FROM pr
  UNION ALL
  SELECT file_name, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, ['document:malformed'] FROM fok WHERE NOT ok),
puts AS (SELECT * FROM put_requests WHERE table_name = 'asset-table' AND len(errors) = 0),
winners AS (SELECT * FROM puts QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY file_name DESC, position DESC) = 1)
""".replace(
    "{values}",
    ",\n              ".join(
        f"CASE WHEN request = 'PutRequest' AND coalesce(list_position(aks, '{c}'), 0) > 0 "
        f"THEN svals[len(aks) + 1 - list_position(list_reverse(aks), '{c}')] END AS {c}"
        for c in ("item_id", "name", "image", "status", "created_at", "updated_at")
    ),
)


def _sorted(column: str, direction: str) -> str:
    nulls = "NULLS FIRST" if direction == "ASC" else "NULLS LAST"
    return (
        f"SELECT row_number() OVER (ORDER BY {column} {direction} {nulls}, item_id ASC) AS pos, {ITEM} FROM assets"
    )


def _pages(source: str) -> str:
    return f"""
ordered AS (SELECT row_number() OVER (ORDER BY updated_at DESC NULLS LAST, item_id ASC) AS pos, * FROM {source}),
pages AS (SELECT (pos - 1) // 1000 + 1 AS page,
                 json_object('data', list(json_object('name', name, 'image', image, 'status', status,
                   'created_at', created_at, 'updated_at', updated_at, 'item_id', item_id) ORDER BY pos))::VARCHAR AS doc
          FROM ordered GROUP BY 1)
SELECT page::BIGINT AS page, doc FROM pages
UNION ALL
SELECT 1::BIGINT, '{{"data":[]}}' WHERE NOT EXISTS (SELECT 1 FROM pages)
"""


def _plain(key: str) -> str:
    """A key without blanks around it, in lower case, without leading zeros before a digit."""
    bare = f"lower(trim({key}, ' ' || chr(9) || chr(10) || chr(13) || chr(8203)))"
    return f"CASE WHEN regexp_matches({bare}, '^0+[0-9]') THEN regexp_replace({bare}, '^0+([0-9])', '\\1') ELSE {bare} END"


def _repaired(stamp: str) -> str:
    """A readable stamp in the store's form and time."""
    bare = f"trim({stamp}, ' ' || chr(9) || chr(10) || chr(13))"
    groups = "['y', 's', 'm', 'd', 'h', 'n', 'e', 'z']"
    form = "^([0-9]{4})([-/])([0-9]{2})[-/]([0-9]{2})[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:[.][0-9]+)?)?(Z?)$"
    found = f"regexp_extract({bare}, '{form}', {groups})"
    text = "f.y || '-' || f.m || '-' || f.d || ' ' || f.h || ':' || f.n || ':' || CASE f.e WHEN '' THEN '00' ELSE f.e END"
    return f"""CASE WHEN regexp_full_match({bare}, '[0-9]{{10}}')
        THEN strftime(make_timestamp({bare}::BIGINT * 1000000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S')
        ELSE (SELECT strftime(try_cast({text} AS TIMESTAMP) + CASE f.z WHEN 'Z' THEN INTERVAL 8 HOUR ELSE INTERVAL 0 HOUR END,
                              '%Y-%m-%d %H:%M:%S')
              FROM (SELECT {found} AS f) WHERE f.s = substr({bare}, 8, 1)) END"""


PATCH_ASSETS_SQL = f"WITH {VALIDATED_PATCHES} SELECT {ITEM} FROM patched"

PATCH_OUTCOMES_SQL = f"""WITH {VALIDATED_PATCHES}
SELECT seq, item_id,
       CASE WHEN len(errors) > 0 THEN 'invalid'
            WHEN item_id NOT IN (SELECT item_id FROM assets) THEN 'not_found' ELSE 'applied' END AS outcome,
       CASE WHEN len(errors) = 0 AND item_id IN (SELECT item_id FROM assets) THEN status END AS status,
       CASE WHEN len(errors) = 0 AND item_id IN (SELECT item_id FROM assets) THEN {STAMP.format(ts='ts')} END AS updated_at
FROM pv"""

SERVE_KEY_LOOKUPS_SQL = f"""WITH dl AS (SELECT seq, any_value(item_id) AS item_id FROM key_lookups GROUP BY seq)
SELECT dl.seq, a.item_id, a.name, a.image, a.status, a.created_at, a.updated_at
FROM dl JOIN assets a ON a.item_id = dl.item_id"""

BULK_LOAD_ASSETS_SQL = f"""WITH {PUT_REQUESTS}
SELECT {ITEM} FROM assets WHERE item_id NOT IN (SELECT item_id FROM winners)
UNION ALL SELECT {ITEM} FROM winners"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "scan_assets": f"SELECT {ITEM} FROM assets",
        "project_assets": "SELECT name, image, status, created_at, updated_at, item_id FROM assets",
        "get_asset": f"SELECT {ITEM} FROM assets WHERE item_id = '1'",
        "sort_updated_asc": _sorted("updated_at", "ASC"),
        "sort_updated_desc": _sorted("updated_at", "DESC"),
        "sort_created_asc": _sorted("created_at", "ASC"),
        "sort_created_desc": _sorted("created_at", "DESC"),
        "list_assets": "SELECT row_number() OVER (ORDER BY created_at ASC NULLS FIRST, item_id ASC) AS pos, "
        "name, image, status, created_at, updated_at, item_id FROM assets",
        "resolve_list_modes": """SELECT seq, CASE
              WHEN coalesce(updated_at, '') <> '' THEN
                CASE updated_at WHEN 'ascend' THEN 'updated_asc' WHEN 'descend' THEN 'updated_desc' ELSE 'none' END
              WHEN created_at = 'ascend' THEN 'created_asc'
              WHEN created_at = 'descend' THEN 'created_desc'
              ELSE 'none' END AS mode
            FROM list_calls""",
        "status_codes": "SELECT a.item_id, a.status, s.code::INTEGER AS code FROM assets a "
        "LEFT JOIN asset_states s ON s.state = a.status",
        "asset_labels": "SELECT item_id, 'item_id:' || coalesce(item_id, 'None') || ', name:' || "
        "coalesce(name, 'None') AS label FROM assets",
        "apply_defaults": f"SELECT item_id, name, image, coalesce(status, 'undetermined') AS status, "
        f"coalesce(created_at, {RUN_STAMP}) AS created_at, coalesce(updated_at, {RUN_STAMP}) AS updated_at FROM assets",
        "check_constraints": """WITH k AS (SELECT item_id, count(*) AS n,
                   bool_or(name IS NULL) AS name_null, bool_or(image IS NULL) AS image_null,
                   bool_or(status IS NULL) AS status_null, bool_or(created_at IS NULL) AS created_null,
                   bool_or(updated_at IS NULL) AS updated_null FROM assets GROUP BY item_id)
            SELECT item_id, 'item_id:null' AS rule FROM k WHERE item_id IS NULL
            UNION ALL SELECT item_id, 'item_id:empty' FROM k WHERE item_id = ''
            UNION ALL SELECT item_id, 'item_id:duplicate' FROM k WHERE item_id IS NOT NULL AND n > 1
            UNION ALL SELECT item_id, 'name:null' FROM k WHERE name_null
            UNION ALL SELECT item_id, 'image:null' FROM k WHERE image_null
            UNION ALL SELECT item_id, 'status:null' FROM k WHERE status_null
            UNION ALL SELECT item_id, 'created_at:null' FROM k WHERE created_null
            UNION ALL SELECT item_id, 'updated_at:null' FROM k WHERE updated_null""",
        "write_clean_snapshot": f"""SELECT {ITEM} FROM assets
            WHERE item_id IS NOT NULL AND item_id <> '' AND name IS NOT NULL AND image IS NOT NULL
              AND status IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL
              AND item_id IN (SELECT item_id FROM assets GROUP BY item_id HAVING count(*) = 1)""",
        "update_one_status": f"""SELECT item_id, name, image,
              CASE WHEN item_id = '1' THEN 'fault' ELSE status END AS status, created_at,
              CASE WHEN item_id = '1' THEN {RUN_STAMP} ELSE updated_at END AS updated_at FROM assets""",
        "json_records": """SELECT item_id, json_object('name', name, 'image', image, 'status', status,
              'created_at', created_at, 'updated_at', updated_at, 'item_id', item_id)::VARCHAR AS record FROM assets""",
        "json_pages": "WITH " + _pages("assets"),
        "dedupe_patch_deliveries": "SELECT seq, any_value(ts) AS ts, any_value(item_id) AS item_id, "
        "any_value(body) AS body FROM status_patches GROUP BY seq",
        "local_stamps": f"SELECT seq, any_value(ts) AS ts, {STAMP.format(ts='any_value(ts)')} AS stamp "
        "FROM status_patches GROUP BY seq",
        "validate_patch_bodies": f"WITH {VALIDATED_PATCHES} SELECT seq, ts, item_id, status, errors FROM pv",
        "latest_patch_per_key": f"WITH {VALIDATED_PATCHES} SELECT item_id, seq, ts, status FROM latest",
        "patch_assets": PATCH_ASSETS_SQL,
        "stream_status_patches": PATCH_ASSETS_SQL,
        "patch_delta": f"WITH {VALIDATED_PATCHES} SELECT {ITEM} FROM patched "
        "WHERE item_id IN (SELECT item_id FROM latest)",
        "missing_patch_keys": f"WITH {VALIDATED_PATCHES} SELECT seq, item_id FROM pv "
        "WHERE len(errors) = 0 AND item_id NOT IN (SELECT item_id FROM assets)",
        "patch_outcomes": PATCH_OUTCOMES_SQL,
        "stream_patch_outcomes": PATCH_OUTCOMES_SQL,
        "snapshot_compaction": f"""WITH {VALIDATED_PATCHES}
            SELECT pv.seq, pv.item_id,
                   CASE WHEN len(pv.errors) > 0 THEN 'invalid' WHEN p.item_id IS NULL THEN 'not_found'
                        WHEN pv.seq = latest.seq THEN 'folded' ELSE 'superseded' END AS fate,
                   p.status, p.updated_at
            FROM pv LEFT JOIN patched p ON p.item_id = pv.item_id LEFT JOIN latest ON latest.item_id = pv.item_id""",
        "fault_downtime": f"""WITH {VALIDATED_PATCHES},
            e AS (SELECT item_id, ts, seq, status FROM valid WHERE item_id IN (SELECT item_id FROM assets)
                  UNION ALL SELECT item_id, TIMESTAMP '1900-01-01', -1, status FROM assets),
            m AS (SELECT *, max(seq) OVER (PARTITION BY item_id ORDER BY ts, seq DESC
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best FROM e),
            i AS (SELECT item_id, coalesce(status = 'fault', false) AS down,
                         greatest(ts, TIMESTAMP '2024-01-01') AS a,
                         least(coalesce(lead(ts) OVER (PARTITION BY item_id ORDER BY ts), TIMESTAMP '2025-01-01'),
                               TIMESTAMP '2025-01-01') AS b
                  FROM m WHERE best IS NULL OR seq > best),
            g AS (SELECT *, sum(CASE WHEN down THEN 0 ELSE 1 END) OVER (PARTITION BY item_id ORDER BY a, b) AS spell
                  FROM i WHERE b > a),
            s AS (SELECT item_id, sum(date_diff('microsecond', a, b)) AS us FROM g WHERE down GROUP BY item_id, spell)
            SELECT a.item_id, count(us) AS faults, coalesce(sum(us), 0)::BIGINT AS down_us,
                   coalesce(max(us), 0)::BIGINT AS longest_us
            FROM assets a LEFT JOIN s USING (item_id) GROUP BY a.item_id""",
        "fleet_status_by_day": f"""WITH {VALIDATED_PATCHES},
            days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day),
            e AS (SELECT item_id, ts, seq, status FROM valid WHERE item_id IN (SELECT item_id FROM assets)
                  UNION ALL SELECT item_id, TIMESTAMP '1900-01-01', -1, status FROM assets),
            m AS (SELECT *, max(seq) OVER (PARTITION BY item_id ORDER BY ts, seq DESC
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best FROM e),
            i AS (SELECT status, ts AS a, coalesce(lead(ts) OVER (PARTITION BY item_id ORDER BY ts), TIMESTAMP '2100-01-01') AS b
                  FROM m WHERE best IS NULL OR seq > best),
            c AS (SELECT day, status FROM days JOIN i ON i.a < day + INTERVAL 1 DAY AND i.b >= day + INTERVAL 1 DAY)
            SELECT day, count(*) FILTER (status = 'undetermined') AS undetermined,
                   count(*) FILTER (status = 'normal') AS normal, count(*) FILTER (status = 'fault') AS fault,
                   count(*) FILTER (status IS NULL OR status NOT IN ('undetermined', 'normal', 'fault')) AS other
            FROM c GROUP BY day""",
        "near_miss_keys": f"""WITH {VALIDATED_PATCHES},
            u AS (SELECT item_id, 1 AS p, 0 AS l FROM valid
                  UNION ALL SELECT any_value(item_id), 0, 1 FROM key_lookups GROUP BY seq),
            m AS (SELECT item_id, {_plain('item_id')} AS plain, sum(p)::BIGINT AS patches, sum(l)::BIGINT AS lookups
                  FROM u WHERE item_id NOT IN (SELECT item_id FROM assets) GROUP BY item_id)
            SELECT m.item_id, min(a.item_id) AS stored_id, count(*) AS candidates, any_value(patches) AS patches,
                   any_value(lookups) AS lookups
            FROM m JOIN (SELECT item_id, {_plain('item_id')} AS plain FROM assets) a USING (plain) GROUP BY m.item_id""",
        "repair_stored_assets": f"""SELECT item_id, name, image,
                   CASE WHEN regexp_matches(status, '^[ \\t\\n\\r]*(?i:undetermined|normal|fault)[ \\t\\n\\r]*$')
                        THEN lower(trim(status, ' ' || chr(9) || chr(10) || chr(13))) ELSE status END AS status,
                   {_repaired('created_at')} AS created_at, {_repaired('updated_at')} AS updated_at FROM assets""",
        "hot_key_report": """WITH r AS (
              SELECT 'patch' AS source, seq, any_value(item_id) AS item_id FROM status_patches GROUP BY seq
              UNION ALL SELECT 'lookup', seq, any_value(item_id) FROM key_lookups GROUP BY seq),
            n AS (SELECT source, item_id, count(*) AS requests FROM r GROUP BY ALL),
            t AS (SELECT source, count(*) AS total FROM r GROUP BY ALL)
            SELECT source, item_id, requests, (requests * 200 + total - 1) // total AS salts
            FROM n JOIN t USING (source) WHERE requests * 200 > total""",
        "status_history": f"""WITH {VALIDATED_PATCHES},
            applied AS (SELECT v.seq, v.item_id, v.status, v.ts, a.status AS stored
                        FROM valid v JOIN assets a USING (item_id))
            SELECT seq, item_id,
                   coalesce(lag(status) OVER (PARTITION BY item_id ORDER BY seq),
                            CASE WHEN row_number() OVER (PARTITION BY item_id ORDER BY seq) = 1 THEN stored END)
                     AS prev_status,
                   status, {STAMP.format(ts='ts')} AS updated_at
            FROM applied""",
        "assets_as_of": f"""WITH {VALIDATED_PATCHES.replace(
            'FROM pv WHERE len(errors) = 0', "FROM pv WHERE len(errors) = 0 AND ts < TIMESTAMP '2024-07-01 00:00:00'")}
            SELECT {ITEM} FROM patched""",
        "latest_updated_after_patches": f"""WITH {VALIDATED_PATCHES}
            SELECT row_number() OVER (ORDER BY updated_at DESC NULLS LAST, item_id ASC) AS pos, {ITEM}
            FROM patched ORDER BY pos LIMIT 100""",
        "patched_json_pages": f"WITH {VALIDATED_PATCHES}, " + _pages("patched"),
        "serve_key_lookups": SERVE_KEY_LOOKUPS_SQL,
        "stream_key_lookups": SERVE_KEY_LOOKUPS_SQL,
        "missing_lookup_keys": """SELECT seq, any_value(item_id) AS item_id FROM key_lookups GROUP BY seq
            HAVING any_value(item_id) NOT IN (SELECT item_id FROM assets)""",
        "lookups_as_of_arrival": f"""WITH {VALIDATED_PATCHES},
            dl AS (SELECT seq, any_value(ts) AS ts, any_value(item_id) AS item_id FROM key_lookups GROUP BY seq),
            seen AS (SELECT dl.seq, dl.item_id, v.status, v.ts AS pts
                     FROM dl LEFT JOIN valid v ON v.item_id = dl.item_id AND v.ts <= dl.ts
                     QUALIFY row_number() OVER (PARTITION BY dl.seq ORDER BY v.seq DESC NULLS LAST) = 1)
            SELECT s.seq, a.item_id, a.name, a.image,
                   CASE WHEN s.pts IS NOT NULL THEN s.status ELSE a.status END AS status, a.created_at,
                   CASE WHEN s.pts IS NOT NULL THEN {STAMP.format(ts='s.pts')} ELSE a.updated_at END AS updated_at
            FROM seen s JOIN assets a ON a.item_id = s.item_id""",
        "stream_bulk_loads": BULK_LOAD_ASSETS_SQL,
    }
