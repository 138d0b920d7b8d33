{kind: typeof(any_value(COLUMNS(*))), total: count(*), present: count(COLUMNS(*))} AS '\0'
