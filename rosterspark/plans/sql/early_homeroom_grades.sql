SELECT unnest(['IT', 'PR', 'PK', 'TK', 'KG', '01', '02', '03']) AS code
