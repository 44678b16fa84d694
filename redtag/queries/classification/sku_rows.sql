SELECT * FROM item_master WHERE item_level = 'SKU'
