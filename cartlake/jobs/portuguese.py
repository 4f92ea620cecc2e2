"""Views of the star schema for Portuguese-language dashboards and saved queries."""

from cartlake.sources.lakehouse import Lakehouse

# The Portuguese name of each gold table.
TABLE_NAMES = {
    "dim_customer": "dim_cliente",
    "dim_date": "dim_tempo",
    "dim_order_status": "dim_status_pedido",
    "fact_orders": "fato_pedidos",
}
# The Portuguese name of each gold column.
COLUMN_NAMES = {
    "customer_id": "cliente_id",
    "customer_unique_id": "cliente_unico_id",
    "zip_prefix": "cep_prefixo",
    "city": "cidade",
    "state": "estado",
    "date_id": "data_id",
    "year": "ano",
    "month": "mes",
    "day": "dia",
    "quarter": "trimestre",
    "iso_weekday": "dia_semana",
    "is_weekend": "fim_de_semana",
    "is_holiday": "feriado_nacional",
    "holiday_name": "nome_feriado",
    "status_id": "status_pedido_id",
    "status_label": "status_pedido_descricao",
    "order_id": "pedido_id",
    "purchase_date_id": "data_compra_id",
    "customer_state": "estado_cliente",
    "customer_city": "cidade_cliente",
    "item_count": "quantidade_itens",
    "goods_value": "valor_produtos",
    "freight_value": "valor_frete",
    "total_value": "valor_total",
    "purchased_at": "data_hora_compra",
    "approved_at": "data_hora_aprovacao",
    "shipped_at": "data_hora_envio_transportadora",
    "delivered_at": "data_hora_entrega_cliente",
    "estimated_delivery_at": "data_hora_entrega_estimada",
    "days_to_delivery": "dias_para_entrega",
    "is_delivered": "pedido_entregue",
    "is_late": "pedido_atrasado",
    "purchased_on_holiday": "compra_em_feriado",
    "purchase_month": "mes_compra",
}


def create_portuguese_views(lakehouse: Lakehouse) -> None:
    """Create a view of each published gold table. Views reflect later refreshes automatically."""
    for table, view in TABLE_NAMES.items():
        column_aliases = {
            name: COLUMN_NAMES[name] for name in lakehouse.table("gold", table).columns
        }
        lakehouse.create_view("gold", view, table, column_aliases)
