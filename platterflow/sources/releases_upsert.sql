SELECT id, title, released, country, notes, master_id FROM releases
