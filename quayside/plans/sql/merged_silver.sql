SELECT * FROM revised_silver
