"""DuckDB SQL equivalents of the OSM jobs that need no graph traversal, used to cross-check their results."""

_ELEMENTS_CTE = """
WITH nodes AS (
    SELECT DISTINCT *, coalesce(lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90, false) AS located
    FROM osm_nodes
), ways AS (SELECT DISTINCT * FROM osm_ways
), relations AS (SELECT DISTINCT * FROM osm_relations
), elements AS (
    SELECT 'node' AS type, extract_id, node_id AS id, tags FROM nodes
    UNION ALL SELECT 'way', extract_id, way_id, tags FROM ways
    UNION ALL SELECT 'relation', extract_id, relation_id, tags FROM relations
), tag_values AS (
    SELECT type, extract_id, id, tag.k AS k, arg_max(tag.v, place) AS v
    FROM (SELECT *, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place FROM elements)
    WHERE tag.k IS NOT NULL AND tag.v IS NOT NULL GROUP BY ALL
), refs AS (
    SELECT extract_id, way_id, place, lon, lat, located
    FROM (SELECT extract_id, way_id, unnest(node_refs) AS node_id,
        generate_subscripts(node_refs, 1) AS place FROM ways)
    LEFT JOIN nodes USING (extract_id, node_id)
), lines AS (
    SELECT extract_id, way_id, count(place)::INT AS ref_count,
        (count(*) FILTER (located))::INT AS point_count,
        string_agg(printf('%.7f %.7f', lon, lat), ', ' ORDER BY place) FILTER (located) AS points,
        if(point_count > 1, '(' || points || ')', NULL) AS body
    FROM ways LEFT JOIN refs USING (extract_id, way_id) GROUP BY extract_id, way_id
), entries AS (
    SELECT listed.*, elements.id IS NOT NULL AS resolved
    FROM (SELECT extract_id, relation_id, (generate_subscripts(members, 1) - 1)::INT AS position,
        unnest(members, recursive := true) FROM relations) AS listed
    LEFT JOIN elements
        ON elements.extract_id = listed.extract_id AND type = member_type AND id = member_id
)"""

_RELATION_TAG = """(SELECT extract_id, id AS relation_id, v AS {1} FROM tag_values
    WHERE type = 'relation' AND k = '{0}') USING (extract_id, relation_id)"""

ASSEMBLE_WAYS = f"""{_ELEMENTS_CTE}
SELECT extract_id, way_id, ref_count, point_count, 'LINESTRING ' || body AS geometry FROM lines"""

OSM_RELATION_MEMBERS = f"""{_ELEMENTS_CTE}
SELECT extract_id, relation_id, position, relation_type, member_type, member_id, member_role, resolved
FROM entries LEFT JOIN {_RELATION_TAG.format("type", "relation_type")}"""

OSM_REFERENCE_AUDIT = f"""{_ELEMENTS_CTE}
SELECT extract_id,
    count(*) FILTER (finding = 'node') AS node_count,
    count(*) FILTER (finding = 'way') AS way_count,
    count(*) FILTER (finding = 'relation') AS relation_count,
    count(*) FILTER (finding = 'unlocated') AS unlocated_nodes,
    count(*) FILTER (finding = 'lost node') AS missing_node_refs,
    count(*) FILTER (finding = 'no line') AS ways_without_geometry,
    count(*) FILTER (finding = 'lost member') AS missing_members
FROM (
    SELECT extract_id, type AS finding FROM elements
    UNION ALL SELECT extract_id, 'unlocated' FROM nodes WHERE NOT located
    UNION ALL SELECT extract_id, 'lost node' FROM refs WHERE located IS NULL
    UNION ALL SELECT extract_id, 'no line' FROM lines WHERE body IS NULL
    UNION ALL SELECT extract_id, 'lost member' FROM entries WHERE NOT resolved
) GROUP BY extract_id"""

OSM_TAG_PROFILE = f"""{_ELEMENTS_CTE}
SELECT type, k AS tag_key, sum(uses)::BIGINT AS element_count, sum(uses) / total AS share,
    count(*) AS distinct_values, first(v ORDER BY uses DESC, v) AS top_value, max(uses) AS top_count
FROM (SELECT type, k, v, count(*) AS uses FROM tag_values GROUP BY ALL)
JOIN (SELECT type, count(*) AS total FROM elements GROUP BY ALL) USING (type)
GROUP BY type, k, total"""

OSM_ROAD_LENGTHS = f"""{_ELEMENTS_CTE}, steps AS (
    SELECT extract_id, way_id, radians(lon) AS x, radians(lat) AS y,
        lag(radians(lon)) OVER along AS x0, lag(radians(lat)) OVER along AS y0
    FROM refs WHERE located WINDOW along AS (PARTITION BY extract_id, way_id ORDER BY place)
), lengths AS (
    SELECT extract_id, way_id, sum(2 * 6371008.8 * asin(sqrt(
        sin((y - y0) / 2) ** 2 + cos(y) * cos(y0) * sin((x - x0) / 2) ** 2))) AS metres
    FROM steps GROUP BY ALL
)
SELECT extract_id, highway, count(*) AS way_count,
    count(*) FILTER (point_count < greatest(ref_count, 2)) AS incomplete_ways,
    coalesce(sum(metres), 0) AS length_m
FROM (SELECT extract_id, id AS way_id, v AS highway FROM tag_values WHERE type = 'way' AND k = 'highway')
JOIN lines USING (extract_id, way_id) LEFT JOIN lengths USING (extract_id, way_id)
GROUP BY extract_id, highway"""

OSM_ROUTE_LINES = f"""{_ELEMENTS_CTE}, legs AS (
    SELECT * FROM (SELECT *, member_id AS way_id FROM entries WHERE member_type = 'way')
    LEFT JOIN lines USING (extract_id, way_id)
)
SELECT extract_id, relation_id, route, count(position)::INT AS way_members,
    count(body)::INT AS line_count,
    'MULTILINESTRING (' || string_agg(body, ', ' ORDER BY position) || ')' AS geometry
FROM relations JOIN {_RELATION_TAG.format("type", "relation_type")}
LEFT JOIN {_RELATION_TAG.format("route", "route")}
LEFT JOIN legs USING (extract_id, relation_id)
WHERE relation_type = 'route' GROUP BY extract_id, relation_id, route"""
