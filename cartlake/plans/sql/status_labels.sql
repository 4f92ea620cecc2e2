-- The display label of each order status.
SELECT *
FROM (
    VALUES ('delivered', 'Entregue'), ('shipped', 'Enviado'), ('canceled', 'Cancelado'),
        ('invoiced', 'Faturado'), ('processing', 'Processando'), ('unavailable', 'Indisponível'),
        ('approved', 'Aprovado'), ('created', 'Criado')
) AS labels (status, label)
