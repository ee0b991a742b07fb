-- The population stability index of each of the classifier's inputs.
-- uses: labelled_lines, scorable_feed_lines
WITH both_sides AS (
    SELECT false AS in_feed, item_id, shipping_mode, days_scheduled, region, category_name
    FROM labelled_lines
    UNION
    SELECT true, item_id, shipping_mode, days_scheduled, region, category_name
    FROM scorable_feed_lines
),
levels AS (
    SELECT feature, count(*) FILTER (NOT in_feed) AS trained, count(*) FILTER (in_feed) AS fed,
           (trained + 0.5) / sum(trained + 0.5) OVER (PARTITION BY feature) AS p,
           (fed + 0.5) / sum(fed + 0.5) OVER (PARTITION BY feature) AS q
    FROM (SELECT * REPLACE ((days_scheduled + 0.0)::VARCHAR AS days_scheduled) FROM both_sides)
         UNPIVOT (level FOR feature IN (shipping_mode, days_scheduled, region, category_name))
    GROUP BY feature, level
)
SELECT feature, count(p) AS level_count,
       coalesce(sum(trained), 0)::BIGINT AS training_lines,
       coalesce(sum(fed), 0)::BIGINT AS feed_lines,
       coalesce(sum(fed) FILTER (trained = 0), 0)::BIGINT AS unseen_lines,
       if(least(training_lines, feed_lines) > 0, sum((q - p) * ln(q / p)), NULL) AS stability_index,
       stability_index > 0.2 AS drifted
FROM unnest(['shipping_mode', 'days_scheduled', 'region', 'category_name']) AS inputs (feature)
LEFT JOIN levels USING (feature)
GROUP BY feature
