-- uses: broker_staged
WITH RECURSIVE dealings AS (
    SELECT DISTINCT broker_id, symbol FROM broker_staged WHERE broker_id IS NOT NULL AND symbol IS NOT NULL
),
sized AS (SELECT *, count(*) OVER (PARTITION BY broker_id) AS symbols FROM dealings),
neighbours AS (
    SELECT a.broker_id, b.broker_id AS neighbour, count(*) / (a.symbols + b.symbols - count(*)) AS similarity,
           row_number() OVER (PARTITION BY a.broker_id ORDER BY similarity DESC, b.broker_id) AS place
    FROM sized a JOIN sized b ON a.symbol = b.symbol AND a.broker_id <> b.broker_id
    GROUP BY a.broker_id, b.broker_id, a.symbols, b.symbols
    QUALIFY place <= 5
),
links AS (SELECT broker_id, neighbour FROM neighbours INTERSECT SELECT neighbour, broker_id FROM neighbours),
reachable AS (
    SELECT broker_id, symbols, broker_id AS reached FROM sized
    UNION
    SELECT r.broker_id, r.symbols, l.neighbour FROM reachable r JOIN links l ON l.broker_id = r.reached
)
SELECT r.broker_id, symbols, neighbour AS nearest_broker, similarity, min(reached) AS group_id, count(*) AS group_size
FROM reachable r LEFT JOIN neighbours n ON n.broker_id = r.broker_id AND place = 1
GROUP BY 1, 2, 3, 4
