-- Shows whose cast rows miss a credit id, character, order or cast id.
SELECT DISTINCT tv_id FROM tv_show_cast
WHERE credit_id IS NULL OR "character" IS NULL OR cast_order IS NULL OR cast_id IS NULL
