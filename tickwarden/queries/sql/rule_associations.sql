WITH RECURSIVE items AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY venue, symbol, time_bucket(INTERVAL 5 MINUTE, ts)) AS basket,
           rule_id
    FROM risk_events
),
subsets AS (
    SELECT basket, [rule_id] AS rules FROM items
    UNION ALL
    SELECT basket, list_append(rules, rule_id)
    FROM subsets JOIN items USING (basket) WHERE rule_id > rules[-1]
),
support AS (
    SELECT rules, count(*) AS held, (SELECT max(basket) FROM items) AS total FROM subsets GROUP BY rules
),
splits AS (
    SELECT [other FOR other IN rules IF other != consequent] AS antecedent, consequent, held, total
    FROM support, unnest(rules) AS chosen(consequent)
    WHERE held * 100 >= total
)
SELECT antecedent, consequent, splits.held AS baskets, splits.held / given.held AS confidence,
       confidence / (alone.held / splits.total) AS lift
FROM splits
JOIN support AS given ON given.rules = antecedent
JOIN support AS alone ON alone.rules = [consequent]
WHERE 2 * splits.held >= given.held
