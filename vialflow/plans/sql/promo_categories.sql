SELECT code, category_id, name AS category_name
FROM (SELECT lower(promocode) AS code, min(promocode_category) AS category_id
      FROM promocodes GROUP BY 1)
LEFT JOIN lookups ON kind = 'promocode_categories' AND id = category_id
