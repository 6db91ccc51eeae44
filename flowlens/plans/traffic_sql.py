"""Reference SQL (DuckDB dialect) for the attack-traffic jobs in ``traffic``."""

from __future__ import annotations

from flowlens.plans.flows_sql import projected

ATTACK = (f"SELECT * FROM ({projected('auto')}) WHERE label = 'ddos' AND dst_ip IS NOT NULL "
          f"AND minute IS NOT NULL")

VICTIM_MINUTE_SOURCES_SQL = (f"SELECT dst_ip, minute, count(DISTINCT src_ip) AS n_sources, count(*) AS n_flows "
                             f"FROM ({ATTACK}) GROUP BY dst_ip, minute")

ATTACK_EPISODES_SQL = f"""
WITH a AS ({ATTACK}),
m AS (SELECT dst_ip, minute, count(*) AS n FROM a GROUP BY ALL),
g AS (SELECT *, CASE WHEN lag(minute) OVER w IS NULL
                       OR epoch(minute) - epoch(lag(minute) OVER w) > 300 THEN 1 ELSE 0 END AS new
      FROM m WINDOW w AS (PARTITION BY dst_ip ORDER BY minute)),
e AS (SELECT *, sum(new) OVER (PARTITION BY dst_ip ORDER BY minute) AS ep FROM g),
s AS (SELECT *, min(minute) OVER (PARTITION BY dst_ip, ep) AS start FROM e)
SELECT s.dst_ip, s.start, max(s.minute) + INTERVAL 1 MINUTE AS "end", count(*) AS n_minutes,
       CAST(sum(s.n) AS BIGINT) AS n_flows,
       (SELECT count(DISTINCT a.src_ip) FROM a JOIN s s2 ON a.dst_ip = s2.dst_ip AND a.minute = s2.minute
        WHERE s2.dst_ip = s.dst_ip AND s2.start = s.start) AS n_sources
FROM s GROUP BY s.dst_ip, s.start
"""

TOP_ATTACKED_DESTINATIONS_SQL = f"""
WITH p AS (SELECT * FROM ({projected('auto')}) WHERE label = 'ddos' AND dst_ip IS NOT NULL),
d AS (SELECT dst_ip, count(*) AS n_flows, count(DISTINCT minute) AS n_minutes,
             count(DISTINCT src_ip) AS n_sources FROM p GROUP BY dst_ip)
SELECT CAST(row_number() OVER (ORDER BY n_flows DESC, dst_ip) AS INT) AS rank, dst_ip, n_flows, n_minutes,
       n_sources FROM d QUALIFY rank <= 10
"""

MINUTE_TRAFFIC_SERIES_SQL = f"""
WITH p AS (SELECT * FROM ({projected('auto')}) WHERE label IS NOT NULL AND minute IS NOT NULL),
c AS (SELECT minute, CASE WHEN label = 'ddos' THEN 'attack' ELSE 'other' END AS side, count(*) AS n,
             sum(tot_fwd_pkts) AS f, sum(tot_bwd_pkts) AS b FROM p GROUP BY ALL),
g AS (SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM c),
grid AS (SELECT minute, side FROM g, (VALUES ('attack'), ('other')) v(side))
SELECT grid.minute, grid.side, CAST(coalesce(n, 0) AS BIGINT) AS n_flows, CAST(coalesce(f, 0) AS BIGINT) AS fwd_pkts,
       CAST(coalesce(b, 0) AS BIGINT) AS bwd_pkts
FROM grid LEFT JOIN c USING (minute, side)
"""

SOURCE_FANOUT_MINUTES_SQL = f"""
SELECT src_ip, minute, count(*) AS n_flows, count(DISTINCT dst_ip) AS n_destinations,
       count(DISTINCT dst_port) AS n_dst_ports, count(*) FILTER (WHERE label = 'ddos') AS n_attack_flows
FROM ({projected('auto')}) WHERE src_ip IS NOT NULL AND minute IS NOT NULL GROUP BY src_ip, minute
"""

PAIR_MINUTE_GAPS_SQL = f"""
WITH m AS (SELECT src_ip, dst_ip, minute, count(*) AS n_flows FROM ({projected('auto')})
           WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND minute IS NOT NULL GROUP BY ALL)
SELECT src_ip, dst_ip, minute, lag(minute) OVER w AS previous_minute,
       CAST((epoch(minute) - epoch(lag(minute) OVER w)) / 60 AS BIGINT) AS gap_minutes, n_flows
FROM m WINDOW w AS (PARTITION BY src_ip, dst_ip ORDER BY minute)
"""

ATTACK_SHARE_BY_HOUR_SQL = f"""
WITH p AS (SELECT * FROM ({projected('auto')})
           WHERE dst_ip IS NOT NULL AND minute IS NOT NULL AND label IS NOT NULL),
c AS (SELECT dst_ip, CAST(hour(minute) AS INT) AS hour, count(*) AS n_flows,
             count(*) FILTER (WHERE label = 'ddos') AS n_attack_flows, sum(tot_fwd_pkts) AS fwd_pkts,
             sum(CASE WHEN label = 'ddos' THEN tot_fwd_pkts END) AS attack_fwd_pkts
      FROM p GROUP BY ALL)
SELECT dst_ip, hour, n_flows, n_attack_flows, n_attack_flows / n_flows AS attack_share,
       CASE WHEN fwd_pkts IS NULL OR fwd_pkts = 0 THEN NULL
            ELSE coalesce(attack_fwd_pkts, 0) / fwd_pkts END AS attack_pkt_share
FROM c
"""

ATTACK_SOURCE_BLOCKLIST_SQL = f"""
WITH p AS (SELECT * FROM ({projected('auto')}) WHERE src_ip IS NOT NULL),
e AS ({ATTACK_EPISODES_SQL}),
n AS (SELECT src_ip, count(DISTINCT (p.dst_ip, e.start)) AS n_episodes
      FROM p JOIN e ON p.dst_ip = e.dst_ip AND p.minute >= e.start AND p.minute < e."end"
      WHERE label = 'ddos' GROUP BY src_ip),
s AS (SELECT src_ip, count(*) FILTER (WHERE label = 'ddos') AS n_attack_flows,
             count(DISTINCT dst_ip) FILTER (WHERE label = 'ddos') AS n_destinations,
             min(minute) FILTER (WHERE label = 'ddos') AS first_seen,
             max(minute) FILTER (WHERE label = 'ddos') AS last_seen,
             count(*) FILTER (WHERE label IS DISTINCT FROM 'ddos') AS n_other_flows
      FROM p GROUP BY src_ip)
SELECT src_ip, n_attack_flows, n_destinations, coalesce(n_episodes, 0) AS n_episodes, first_seen, last_seen, n_other_flows
FROM s LEFT JOIN n USING (src_ip) WHERE n_attack_flows > 0
"""

DESTINATION_SURGES_SQL = f"""
WITH m AS (SELECT dst_ip, minute, count(*) AS n_flows, count(DISTINCT src_ip) AS n_sources,
                  count(*) FILTER (WHERE label = 'ddos') AS n_attack
           FROM ({projected('auto')}) WHERE dst_ip IS NOT NULL AND minute IS NOT NULL GROUP BY ALL),
b AS (SELECT m.dst_ip, m.minute, coalesce(sum(h.n_flows), 0) / 60 AS baseline
      FROM m LEFT JOIN m h ON h.dst_ip = m.dst_ip AND h.minute < m.minute AND h.minute >= m.minute - INTERVAL 60 MINUTE
      GROUP BY ALL)
SELECT dst_ip, minute, n_flows, n_sources, baseline, n_flows - baseline AS surge, n_attack FROM m JOIN b USING (dst_ip, minute)
"""

SUSPECT_LABELS_SQL = f"""
WITH e AS ({ATTACK_EPISODES_SQL}),
f AS (SELECT p.dst_ip, e.start AS episode_start, p.src_ip, p.label
      FROM ({projected('auto')}) p JOIN e ON p.dst_ip = e.dst_ip AND p.minute >= e.start AND p.minute < e."end"),
a AS (SELECT dst_ip, episode_start, src_ip, count(*) AS n_attack FROM f WHERE label = 'ddos' GROUP BY ALL)
SELECT f.dst_ip, f.episode_start, f.src_ip, f.label, count(*) AS n_suspect, any_value(n_attack) AS n_attack
FROM f JOIN a ON f.dst_ip = a.dst_ip AND f.episode_start = a.episode_start AND f.src_ip = a.src_ip
WHERE f.label IS DISTINCT FROM 'ddos' GROUP BY ALL
"""

BLOCKLIST_BACKTEST_SQL = f"""
WITH p AS (SELECT CAST(minute AS DATE) AS day, src_ip, coalesce(label = 'ddos', false) AS attack
           FROM ({projected('auto')}) WHERE minute IS NOT NULL),
f AS (SELECT src_ip, min(day) AS first FROM p WHERE attack AND src_ip IS NOT NULL GROUP BY src_ip)
SELECT day, (SELECT count(*) FROM f WHERE f.first < p.day) AS n_blocked, count(*) FILTER (WHERE attack) AS n_attack,
       count(*) FILTER (WHERE attack AND first < day) AS n_attack_stopped, count(*) FILTER (WHERE NOT attack) AS n_other,
       count(*) FILTER (WHERE NOT attack AND first < day) AS n_other_lost
FROM p LEFT JOIN f USING (src_ip) GROUP BY day
"""

ATTACK_IMPACT_SQL = f"""
WITH e AS (SELECT dst_ip, start, "end" FROM ({ATTACK_EPISODES_SQL})),
o AS (SELECT dst_ip, minute, coalesce(tot_bwd_pkts > 0, false) AS answered FROM ({projected('auto')})
      WHERE minute IS NOT NULL AND label IS DISTINCT FROM 'ddos'),
h AS (SELECT dst_ip, start, start - to_minutes(CAST(i AS INT)) AS minute FROM e, range(1, 61) r(i)),
q AS (SELECT * FROM h WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.dst_ip = h.dst_ip AND h.minute >= e.start AND h.minute < e."end")),
b AS (SELECT q.dst_ip, q.start, count(DISTINCT q.minute) AS n_quiet, count(o.minute) AS n, count(*) FILTER (WHERE answered) AS a
      FROM q LEFT JOIN o ON o.dst_ip = q.dst_ip AND o.minute = q.minute GROUP BY ALL),
d AS (SELECT e.dst_ip, e.start, e."end", count(o.minute) AS n, count(*) FILTER (WHERE answered) AS a
      FROM e LEFT JOIN o ON o.dst_ip = e.dst_ip AND o.minute >= e.start AND o.minute < e."end" GROUP BY ALL)
SELECT d.dst_ip, d.start, d."end", coalesce(n_quiet, 0) AS n_quiet_minutes, b.n / nullif(n_quiet, 0) AS flows_before,
       d.n / (epoch(d."end" - d.start) / 60) AS flows_during, b.a / nullif(b.n, 0) AS answered_before, d.a / nullif(d.n, 0) AS answered_during
FROM d LEFT JOIN b USING (dst_ip, start)
"""
