SELECT item AS style, * EXCLUDE (item, style, colour) FROM item_master WHERE item_level = 'STYLE'
