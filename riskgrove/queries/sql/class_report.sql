-- Precision, recall, F1 and support per run and class.
-- uses: class_counts
SELECT run_id, class_id, precision, recall, f1, support FROM class_counts
