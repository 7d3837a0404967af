SELECT * FROM $insert_outcomes WHERE table_name IN ('allergies', 'deliveries', 'menus', 'stock')
