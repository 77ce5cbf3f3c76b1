-- Stored columns of donations_state and their types.
SELECT * FROM (VALUES ('date', 'date'), ('state', 'string'), ('daily', 'bigint'),
                      ('blood_a', 'bigint'), ('blood_b', 'bigint'), ('blood_o', 'bigint'), ('blood_ab', 'bigint'))
       AS t(column_name, data_type)
