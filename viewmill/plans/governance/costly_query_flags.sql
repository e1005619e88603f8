SELECT
    query_id,
    source_table,
    CASE WHEN table_bytes > 0 THEN coalesce(bytes_scanned, 0) / table_bytes ELSE 0 END AS scan_ratio,
    (NOT is_partitioned AND scan_ratio > 0.5) IS TRUE AS unpartitioned_scan,
    (is_partitioned AND scan_ratio > 0.3) IS TRUE AS poor_pruning,
    (columns_selected = total_columns) IS TRUE AS all_columns,
    coalesce(bytes_scanned, 0)::DOUBLE * 5 / pow(1024, 4) AS cost_usd
FROM query_log
WHERE unpartitioned_scan OR poor_pruning OR all_columns
