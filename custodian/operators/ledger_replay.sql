-- Reference replay of every ledger (DuckDB), used to test the Spark replay.
-- It takes another route on purpose: a recursive walk follows the ownership
-- chain, a recursive sequential walk decides registrations, and ASOF joins
-- answer "who owned the ledger / was the sender granted / which hash was
-- registered" at each call.  Timestamps are given out as UTC without zone.
WITH RECURSIVE
dedup AS (
  SELECT lower(ledger) AS ledger, seq, min(ingested_at) AS ingested_at,
         arg_min({'ts': ts, 'method': method, 'sender': lower(sender), 'item_id': item_id, 'item_hash': lower(item_hash),
                  'status': status, 'note': note, 'target': lower(target), 'allowed': allowed}, ingested_at) AS p
  FROM ledger_calls GROUP BY 1, 2
),
flat AS (
  SELECT ledger, seq, timezone('UTC', p.ts) AS ts, p.sender AS sender, p.method AS method, p.item_id AS item_id,
         p.item_hash AS item_hash, p.status AS status, p.note AS note, p.target AS target, p.allowed AS allowed,
         timezone('UTC', ingested_at) AS ingested_at
  FROM dedup
),
clean AS (
  SELECT * FROM flat
  WHERE method IN ('deploy', 'setAuthorized', 'transferOwnership', 'renounceOwnership', 'registerItem', 'updateItem')
    AND NOT ((method = 'setAuthorized' AND (target IS NULL OR allowed IS NULL))
          OR (method = 'transferOwnership' AND target IS NULL)
          OR (method = 'registerItem' AND (item_id IS NULL OR item_hash IS NULL))
          OR (method = 'updateItem' AND (item_id IS NULL OR status IS NULL OR note IS NULL)))
    AND (item_hash IS NULL OR regexp_full_match(item_hash, '0x[0-9a-f]{64}'))
    AND regexp_full_match(sender, '0x[0-9a-f]{40}')
    AND (target IS NULL OR regexp_full_match(target, '0x[0-9a-f]{40}'))
),
late AS (
  SELECT ledger, seq, method, ingested_at, max_seen_seq
  FROM (SELECT *, max(seq) OVER (PARTITION BY ledger ORDER BY ingested_at
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS max_seen_seq
        FROM clean)
  WHERE max_seen_seq > seq
),
replayed AS (
  SELECT * FROM clean  -- replayed calls
),
effective AS (
  SELECT ledger, seq, sender, method,
         CASE WHEN method = 'renounceOwnership' THEN '0x0000000000000000000000000000000000000000' ELSE target END AS new_owner
  FROM replayed
  WHERE seq > 0 AND (method = 'renounceOwnership'
                     OR (method = 'transferOwnership' AND target <> '0x0000000000000000000000000000000000000000'))
),
chain(ledger, seq, owner, method) AS (
  SELECT ledger, seq, sender, method FROM replayed WHERE method = 'deploy' AND seq = 0
  UNION ALL
  SELECT c.ledger, min(e.seq), arg_min(e.new_owner, e.seq), arg_min(e.method, e.seq)
  FROM chain c JOIN effective e ON e.ledger = c.ledger AND e.sender = c.owner AND e.seq > c.seq
  WHERE c.method <> 'renounceOwnership'
  GROUP BY c.ledger, c.seq
),
owners AS (
  SELECT ledger, owner, seq AS from_seq, lead(seq) OVER (PARTITION BY ledger ORDER BY seq) AS to_seq FROM chain
),
judged AS (
  SELECT c.*, o.owner AS owner_before,
         coalesce(o.owner IS NOT NULL AND o.owner <> '0x0000000000000000000000000000000000000000' AND c.sender = o.owner, false) AS is_owner
  FROM replayed c ASOF LEFT JOIN chain o ON c.ledger = o.ledger AND c.seq > o.seq
),
granted_calls AS (
  SELECT ledger, target AS address, allowed, seq FROM judged WHERE method = 'setAuthorized' AND is_owner
),
grants AS (
  SELECT ledger, address, allowed, seq AS from_seq,
         lead(seq) OVER (PARTITION BY ledger, address ORDER BY seq) AS to_seq
  FROM granted_calls
),
writes AS (
  SELECT j.*, j.is_owner AS as_owner, coalesce(g.allowed, false) AS granted,
         j.is_owner OR coalesce(g.allowed, false) AS permitted
  FROM judged j ASOF LEFT JOIN granted_calls g ON j.ledger = g.ledger AND j.sender = g.address AND j.seq > g.seq
  WHERE j.method IN ('registerItem', 'updateItem')
),
cand AS (
  SELECT ledger, seq, item_id, item_hash, ts, row_number() OVER (PARTITION BY ledger ORDER BY seq) AS k
  FROM writes WHERE method = 'registerItem' AND permitted
),
walk(ledger, k, hashes, ids, ok, seq) AS (
  SELECT DISTINCT ledger, 0::BIGINT, []::VARCHAR[], []::VARCHAR[], false, NULL::BIGINT FROM cand
  UNION ALL
  SELECT w.ledger, w.k + 1,
         CASE WHEN NOT list_contains(w.hashes, c.item_hash) AND NOT list_contains(w.ids, c.item_id)
              THEN list_append(w.hashes, c.item_hash) ELSE w.hashes END,
         CASE WHEN NOT list_contains(w.hashes, c.item_hash) AND NOT list_contains(w.ids, c.item_id)
                   AND c.item_hash <> '0x0000000000000000000000000000000000000000000000000000000000000000'
              THEN list_append(w.ids, c.item_id) ELSE w.ids END,
         NOT list_contains(w.hashes, c.item_hash) AND NOT list_contains(w.ids, c.item_id),
         c.seq
  FROM walk w JOIN cand c ON c.ledger = w.ledger AND c.k = w.k + 1
),
registry AS (
  SELECT c.ledger, c.item_id, c.item_hash, c.seq, c.ts FROM walk w JOIN cand c ON c.ledger = w.ledger AND c.seq = w.seq WHERE w.ok
),
held AS (
  SELECT * FROM registry WHERE item_hash <> '0x0000000000000000000000000000000000000000000000000000000000000000'
),
accepted_updates AS (
  SELECT ledger, item_id, seq, sender AS actor, status, note, ts
  FROM writes WHERE method = 'updateItem' AND permitted AND status BETWEEN 0 AND 6
),
updates AS (
  SELECT u.ledger, u.item_id, (row_number() OVER (PARTITION BY u.ledger, u.item_id ORDER BY u.seq) - 1)::BIGINT AS update_index,
         u.seq, u.actor, u.status, u.note, u.ts,
         coalesce(h.item_hash, '0x0000000000000000000000000000000000000000000000000000000000000000') AS item_hash
  FROM accepted_updates u ASOF LEFT JOIN held h ON u.ledger = h.ledger AND u.item_id = h.item_id AND u.seq > h.seq
),
outcomes AS (
  SELECT j.ledger, j.seq, j.method, j.sender,
    CASE
      WHEN j.method = 'deploy' THEN CASE WHEN j.seq = 0 THEN NULL ELSE 'Ledger already deployed' END
      WHEN j.method IN ('transferOwnership', 'renounceOwnership') THEN
        CASE WHEN ch.seq IS NOT NULL THEN NULL
             WHEN NOT j.is_owner THEN 'Ownable: caller is not the owner'
             WHEN j.method = 'transferOwnership' AND j.target = '0x0000000000000000000000000000000000000000'
               THEN 'Ownable: new owner is the zero address'
             ELSE 'Ownable: caller is not the owner' END
      WHEN j.method = 'setAuthorized' THEN CASE WHEN j.is_owner THEN NULL ELSE 'Ownable: caller is not the owner' END
      WHEN j.method = 'updateItem' THEN
        CASE WHEN NOT (j.status BETWEEN 0 AND 6) THEN 'Invalid status'
             WHEN NOT w.permitted THEN 'Not authorized' END
      ELSE
        CASE WHEN NOT w.permitted THEN 'Not authorized'
             WHEN r.seq IS NOT NULL THEN NULL
             WHEN EXISTS (SELECT 1 FROM registry x WHERE x.ledger = j.ledger AND x.item_hash = j.item_hash AND x.seq < j.seq)
               THEN 'Item hash already registered'
             ELSE 'Item ID already registered' END
    END AS error
  FROM judged j
  LEFT JOIN writes w ON w.ledger = j.ledger AND w.seq = j.seq
  LEFT JOIN registry r ON r.ledger = j.ledger AND r.seq = j.seq
  LEFT JOIN chain ch ON ch.ledger = j.ledger AND ch.seq = j.seq AND ch.method <> 'deploy'
),
item_probes AS (
  SELECT DISTINCT ledger, item_id FROM clean WHERE method IN ('registerItem', 'updateItem')
),
current_hashes AS (
  SELECT ledger, item_id, item_hash FROM held
)
