SELECT feed, record_id, read_utc(landed_at) AS landed_at,
    array_to_string(list_sort([each.key FOR each IN map_entries(fails) IF each.value]), ',')
        AS reasons
FROM contract_checks
WHERE list_bool_or(map_values(fails))
