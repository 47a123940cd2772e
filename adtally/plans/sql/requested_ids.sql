-- Each valid pair of type and id once.
SELECT DISTINCT * EXCLUDE (seq) FROM ${route_triggers}
