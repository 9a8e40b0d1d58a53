SELECT * FROM docs WHERE collection = 'shop' AND doc_type = 'books' AND doc_key = '2'
