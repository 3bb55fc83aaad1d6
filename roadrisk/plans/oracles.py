"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant is one SELECT over the raw input layers registered as views
under their layer names.  The SQL is written independently of the Spark
jobs (window de-duplication instead of aggregates, list functions instead of
joins where natural) and the tests compare the two results.
"""

from __future__ import annotations

from roadrisk.plans.pipeline import STUDY_AREA_CODES

_CODES = ", ".join(f"'{c}'" for c in STUDY_AREA_CODES)

_CURRENT = """
cw AS (
    SELECT way_id, node_ids, tags FROM osm_ways
    QUALIFY row_number() OVER (PARTITION BY way_id ORDER BY version DESC) = 1
),
cn AS (
    SELECT node_id, lon, lat FROM osm_nodes
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
),
refs AS (
    SELECT way_id, unnest(node_ids) AS node_id, unnest(generate_series(0, len(node_ids) - 1)) AS position
    FROM cw
),
placed AS (
    SELECT r.way_id, r.position, r.node_id, cn.lon, cn.lat,
           CASE WHEN cn.node_id IS NULL THEN 'missing'
                WHEN cn.lon IS NULL OR cn.lat IS NULL THEN 'no_position' END AS problem
    FROM refs r LEFT JOIN cn ON r.node_id = cn.node_id
),
assembled AS (
    SELECT way_id, count(*) AS nv, min(lon) AS xmin, max(lon) AS xmax, min(lat) AS ymin, max(lat) AS ymax
    FROM placed WHERE problem IS NULL GROUP BY way_id HAVING count(*) >= 2
)"""

HIGHWAY_VALUE_PROFILE_SQL = f"""
WITH {_CURRENT}
SELECT cw.tags['highway'] AS highway,
       lower(regexp_replace(cw.tags['highway'], '^\\s+|\\s+$', '', 'g')) AS normalized,
       count(*) AS ways,
       sum(a.nv)::BIGINT AS vertices
FROM cw JOIN assembled a ON cw.way_id = a.way_id
GROUP BY 1, 2
"""

OSM_REFERENCE_INTEGRITY_SQL = f"""
WITH {_CURRENT},
ok AS (SELECT way_id, count(*) FILTER (WHERE problem IS NULL) AS resolvable FROM placed GROUP BY way_id)
SELECT p.way_id, p.position::INTEGER AS position, p.node_id, p.problem, ok.resolvable < 2 AS will_drop
FROM placed p JOIN ok ON p.way_id = ok.way_id
WHERE p.problem IS NOT NULL
"""


def _key_report(layer: str, keys: list[str], orphans: str = "0") -> str:
    null_test = " OR ".join(f"{k} IS NULL" for k in keys)
    key_list = ", ".join(keys)
    return f"""
SELECT '{layer}' AS layer,
       (SELECT count(*) FROM {layer}) AS rows,
       (SELECT count(*) FROM {layer} WHERE {null_test}) AS null_keys,
       (SELECT count(*) FROM {layer})
         - (SELECT count(*) FROM {layer} WHERE {null_test})
         - (SELECT count(*) FROM (SELECT DISTINCT {key_list} FROM {layer} WHERE NOT ({null_test}))) AS duplicate_rows,
       ({orphans})::BIGINT AS orphan_rows"""


_WAY_ORPHANS = """SELECT count(*) FROM (
    SELECT unnest(node_ids) AS node_id FROM osm_ways
    QUALIFY row_number() OVER (PARTITION BY way_id ORDER BY version DESC) = 1
) r WHERE NOT EXISTS (SELECT 1 FROM osm_nodes n WHERE n.node_id = r.node_id)"""

_CELL_ORPHANS = """SELECT count(*) FROM dem_cells c
    WHERE NOT EXISTS (SELECT 1 FROM dem_scenes s WHERE s.scene_id = c.scene_id)"""

VALIDATE_SOURCE_DATA_SQL = (
    "SELECT layer, rows, null_keys, duplicate_rows, orphan_rows,\n"
    "       CASE WHEN rows > 0 AND null_keys = 0 AND duplicate_rows = 0 AND orphan_rows = 0\n"
    "            THEN 'OK' ELSE 'FAIL' END AS status\nFROM ("
    + "\nUNION ALL".join(
        [
            _key_report("states", ["adm1_code"]),
            _key_report("osm_nodes", ["node_id", "version"]),
            _key_report("osm_ways", ["way_id", "version"], _WAY_ORPHANS),
            _key_report("flowlines", ["objectid"]),
            _key_report("waterbodies", ["objectid"]),
            _key_report("dem_scenes", ["scene_id"]),
            _key_report("dem_cells", ["scene_id", "col", "row"], _CELL_ORPHANS),
        ]
    )
    + "\n)"
)

PROFILE_RASTER_SCENES_SQL = """
WITH v AS (
    SELECT c.scene_id,
           CASE WHEN c.value IS NOT NULL AND c.value::DOUBLE <> s.nodata THEN c.value::DOUBLE END AS v
    FROM dem_cells c JOIN dem_scenes s ON c.scene_id = s.scene_id
),
st AS (
    SELECT scene_id, count(*) AS cells, count(v) AS valid, min(v) AS min_value, max(v) AS max_value,
           avg(v) AS mean_value, stddev_pop(v) AS stddev_value
    FROM v GROUP BY scene_id
)
SELECT s.scene_id, s.width, s.height, s.x0 AS west, s.y0 AS north,
       s.x0 + s.width * s.dx AS east, s.y0 + s.height * s.dy AS south,
       coalesce(st.cells, 0)::BIGINT AS cells, st.min_value, st.max_value, st.mean_value,
       CASE WHEN st.valid > 0 THEN st.stddev_value END AS stddev_value,
       100.0 * coalesce(st.valid, 0) / (s.width::DOUBLE * s.height) AS valid_percent
FROM dem_scenes s LEFT JOIN st ON s.scene_id = st.scene_id
"""

SPLIT_EXTENTS_SQL = f"""
WITH v AS (SELECT unnest(flatten(flatten(geom))) AS p FROM states WHERE iso_3166_2 IN ({_CODES})),
e AS (SELECT min(p.y) AS s, max(p.y) AS n, min(p.x) AS w, max(p.x) AS e FROM v),
t AS (SELECT range AS tile FROM range(0, 6))
SELECT tile::INTEGER AS tile,
       e.s + (tile // 3) * ((e.n - e.s) / 2) AS south,
       e.s + (tile // 3) * ((e.n - e.s) / 2) + (e.n - e.s) / 2 AS north,
       e.w + (tile % 3) * ((e.e - e.w) / 3) AS west,
       e.w + (tile % 3) * ((e.e - e.w) / 3) + (e.e - e.w) / 3 AS east
FROM t, e WHERE e.s IS NOT NULL
"""

PROFILE_VECTOR_LAYERS_SQL = f"""
WITH {_CURRENT},
sv AS (SELECT unnest(flatten(flatten(geom))) AS p FROM states),
fv AS (SELECT unnest(flatten(geom)) AS p FROM flowlines),
wv AS (SELECT unnest(flatten(flatten(geom))) AS p FROM waterbodies)
SELECT 'states' AS layer, (SELECT count(*) FROM states) AS features,
       (SELECT count(*) FROM states WHERE geom IS NULL) AS null_geometries,
       (SELECT count(*) FROM sv)::BIGINT AS vertices,
       (SELECT min(p.x) FROM sv) AS xmin, (SELECT min(p.y) FROM sv) AS ymin,
       (SELECT max(p.x) FROM sv) AS xmax, (SELECT max(p.y) FROM sv) AS ymax
UNION ALL
SELECT 'flowlines', (SELECT count(*) FROM flowlines), (SELECT count(*) FROM flowlines WHERE geom IS NULL),
       (SELECT count(*) FROM fv)::BIGINT,
       (SELECT min(p.x) FROM fv), (SELECT min(p.y) FROM fv), (SELECT max(p.x) FROM fv), (SELECT max(p.y) FROM fv)
UNION ALL
SELECT 'waterbodies', (SELECT count(*) FROM waterbodies), (SELECT count(*) FROM waterbodies WHERE geom IS NULL),
       (SELECT count(*) FROM wv)::BIGINT,
       (SELECT min(p.x) FROM wv), (SELECT min(p.y) FROM wv), (SELECT max(p.x) FROM wv), (SELECT max(p.y) FROM wv)
UNION ALL
SELECT 'roads', (SELECT count(*) FROM assembled), 0, (SELECT coalesce(sum(nv), 0) FROM assembled)::BIGINT,
       (SELECT min(xmin) FROM assembled), (SELECT min(ymin) FROM assembled),
       (SELECT max(xmax) FROM assembled), (SELECT max(ymax) FROM assembled)
"""

ORACLES = {
    "highway_value_profile": HIGHWAY_VALUE_PROFILE_SQL,
    "osm_reference_integrity": OSM_REFERENCE_INTEGRITY_SQL,
    "validate_source_data": VALIDATE_SOURCE_DATA_SQL,
    "profile_raster_scenes": PROFILE_RASTER_SCENES_SQL,
    "split_extents": SPLIT_EXTENTS_SQL,
    "profile_vector_layers": PROFILE_VECTOR_LAYERS_SQL,
}
