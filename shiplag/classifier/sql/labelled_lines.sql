-- The lines that the classifier can learn from.
-- uses: classifier_lines
SELECT * RENAME (late_delivery_risk AS actual)
FROM classifier_lines
WHERE days_scheduled IS NOT NULL AND late_delivery_risk IN (0, 1)
