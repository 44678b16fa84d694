SELECT geo_id, prod_id, style, colour, store, end_dt, update_dt FROM plan_marks WHERE kind = 'HOLD'
