-- One current row per station: the last row with that id in file order.
SELECT ptcar_id, classification_en, complete_name_in_dutch, latitude, longitude
FROM (SELECT *, row_number() OVER () AS file_row FROM stations)
QUALIFY row_number() OVER (PARTITION BY ptcar_id ORDER BY file_row DESC) = 1
