SELECT DATE '2024-05-06'
