SELECT filter_id, section,
       (row_number() OVER (PARTITION BY filter_id, section
            ORDER BY round(if(section = 'top_product', -sales, sales), 4), name))::INT AS position,
       name, sales AS total_sales, quantity AS total_quantity
FROM (SELECT filter_id, section, name, coalesce(sum(total_sales), 0) AS sales,
             coalesce(sum(total_quantity), 0)::BIGINT AS quantity
      FROM selected_sales
      UNPIVOT (name FOR section IN (product_name AS top_product, category_name AS low_category))
      GROUP BY ALL)
QUALIFY position <= if(section = 'top_product', 5, 3)
