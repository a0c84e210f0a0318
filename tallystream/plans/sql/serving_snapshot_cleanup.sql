-- Snapshots beyond the ten newest that no running read names.
WITH s AS (SELECT *, row_number() OVER (ORDER BY committed_at DESC, id_snapshot DESC) AS k FROM serving_snapshots)
SELECT id_snapshot, committed_at, size_bytes FROM s
WHERE k > 10 AND NOT EXISTS (
  SELECT 1 FROM snapshot_reads r WHERE r.id_snapshot = s.id_snapshot
  AND NOT EXISTS (SELECT 1 FROM snapshot_reads e WHERE e.id_read = r.id_read AND e.closed_at IS NOT NULL))
