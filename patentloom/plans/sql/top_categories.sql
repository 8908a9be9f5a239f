SELECT mainclass_id, patents FROM ranked_categories WHERE position <= 10
