WITH sales AS (
    SELECT
        user_id,
        total_amount,
        unnest(['COUNTRY', 'REGION', 'ALL']) AS area_level,
        unnest([code, region, 'ALL']) AS area
    FROM shop_orders
    LEFT JOIN shop_users AS buyer ON buyer.id = user_id
    LEFT JOIN shop_countries ON strip_accents(lower(code)) = strip_accents(lower(country_code))
),
areas (area_level, area, population) AS (
    SELECT 'COUNTRY', code, population FROM shop_countries
    UNION ALL SELECT 'REGION', region, sum(population)::BIGINT FROM shop_countries GROUP BY region
    UNION ALL SELECT 'ALL', 'ALL', coalesce(sum(population), 0)::BIGINT FROM shop_countries
)
SELECT
    area_level,
    area,
    count(DISTINCT user_id) AS buyers,
    count(user_id) AS order_count,
    coalesce(sum(total_amount), 0) AS revenue,
    population,
    revenue::DOUBLE * 1e6 / nullif(population, 0) AS revenue_per_million
FROM areas
LEFT JOIN sales USING (area_level, area)
GROUP BY area_level, area, population
