SELECT feed, split_part(verdict.key, ':', 2) AS field, split_part(verdict.key, ':', 1) AS rule,
    count(*) AS checked_rows,
    count(*) FILTER (verdict.value) AS failed_rows,
    failed_rows / checked_rows AS failure_rate,
    max(read_utc(landed_at)) FILTER (verdict.value) AS last_failed_at
FROM (SELECT feed, landed_at, unnest(map_entries(fails)) AS verdict FROM contract_checks)
GROUP BY 1, 2, 3
