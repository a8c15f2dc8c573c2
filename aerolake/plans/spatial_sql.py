"""DuckDB statements of the spatial jobs by brute force over every city-station pair.

They state the results independently of the grid-cell search the jobs use.
"""

_HAVERSINE = (
    "2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
    "cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"
)

_CITIES = """(
    WITH n AS (
      SELECT regexp_replace(regexp_replace(lower(city), '^\\s+|\\s+$', '', 'g'), '\\s+', '_', 'g') AS city,
             point_id, latitude, longitude FROM locations),
    c AS (SELECT city, min(point_id) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS point_id
          FROM n GROUP BY city)
    SELECT c.city, n.latitude, n.longitude FROM c JOIN n ON n.point_id = c.point_id)"""

_STATIONS = "(SELECT * FROM weather_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"

NEAREST_STATIONS_SQL = f"""
    SELECT city, CAST(rank AS INTEGER) AS rank, station_id, distance_m, name FROM (
      SELECT c.city, s.station_id, s.names[1].name AS name,
             {_HAVERSINE.format(lat1='c.latitude', lon1='c.longitude', lat2='s.latitude', lon2='s.longitude')} AS distance_m,
             row_number() OVER (PARTITION BY c.city ORDER BY
               {_HAVERSINE.format(lat1='c.latitude', lon1='c.longitude', lat2='s.latitude', lon2='s.longitude')}, s.station_id) AS rank
      FROM {_CITIES} c, {_STATIONS} s
      WHERE {_HAVERSINE.format(lat1='c.latitude', lon1='c.longitude', lat2='s.latitude', lon2='s.longitude')} <= 100000.0) r
    WHERE rank <= 50"""

NEAREST_LOCATION_PER_STATION_SQL = f"""
    SELECT station_id, city, distance_m FROM (
      SELECT s.station_id, c.city,
             {_HAVERSINE.format(lat1='s.latitude', lon1='s.longitude', lat2='c.latitude', lon2='c.longitude')} AS distance_m,
             row_number() OVER (PARTITION BY s.station_id ORDER BY
               {_HAVERSINE.format(lat1='s.latitude', lon1='s.longitude', lat2='c.latitude', lon2='c.longitude')}, c.city) AS r
      FROM {_STATIONS} s, {_CITIES} c) x
    WHERE r = 1"""

NEARBY_CITY_PAIRS_SQL = f"""
    SELECT a.city AS city_a, b.city AS city_b,
           {_HAVERSINE.format(lat1='a.latitude', lon1='a.longitude', lat2='b.latitude', lon2='b.longitude')} AS distance_m
    FROM {_CITIES} a, {_CITIES} b
    WHERE a.city < b.city
      AND {_HAVERSINE.format(lat1='a.latitude', lon1='a.longitude', lat2='b.latitude', lon2='b.longitude')} <= 25000.0"""

STATION_PRIMARY_NAMES_SQL = """
    SELECT station_id, names[1].lang AS name_language, names[1].name AS name, CAST(len(names) AS INTEGER) AS name_count,
           CASE WHEN names[1].name IS NULL THEN NULL ELSE regexp_matches(names[1].name, '[^\\x00-\\x7F]') END AS non_ascii
    FROM weather_stations"""
