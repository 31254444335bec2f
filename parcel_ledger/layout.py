"""Column names and positions in the carrier's headerless export."""


def _numbered_columns(prefix: str, first: int, last: int) -> str:
    return " ".join(f"{prefix}_{number}" for number in range(first, last + 1))


def _address_columns(prefix: str) -> str:
    fields = "name company_name address_line_1 address_line_2 city state postal country"
    return " ".join(f"{prefix}_{field}" for field in fields.split())


# Default column names, in export order. A header file can override them.
COLUMN_NAMES = f"""
    version recipient_number account_number account_country invoice_date invoice_number
    invoice_type_code invoice_type_detail_code account_tax_id invoice_currency_code invoice_amount
    transaction_date pickup_record_number lead_shipment_number world_ease_number
    {_numbered_columns("shipment_reference_number", 1, 2)}
    bill_option_code package_quantity oversize_quantity tracking_number
    {_numbered_columns("package_reference_number", 1, 5)}
    entered_weight entered_weight_unit_of_measure billed_weight billed_weight_unit_of_measure
    container_type billed_weight_type package_dimensions zone charge_category_code
    charge_category_detail_code charge_source type_code_1 type_detail_code_1 type_detail_value_1
    type_code_2 type_detail_code_2 type_detail_value_2 charge_classification_code
    charge_description_code charge_description charged_unit_quantity basis_currency_code basis_value
    tax_indicator transaction_currency_code incentive_amount net_amount miscellaneous_currency_code
    miscellaneous_incentive_amount miscellaneous_net_amount alternate_invoicing_currency_code
    alternate_invoice_amount invoice_exchange_rate tax_variance_amount currency_variance_amount
    invoice_level_charge invoice_due_date alternate_invoice_number store_number
    customer_reference_number
    {_address_columns("sender")} {_address_columns("receiver")} {_address_columns("third_party")} {_address_columns("sold_to")}
    miscellaneous_address_qual_1 {_address_columns("miscellaneous_address_1")}
    miscellaneous_address_qual_2 {_address_columns("miscellaneous_address_2")}
    shipment_date shipment_export_date shipment_import_date entry_date direct_shipment_date
    shipment_delivery_date shipment_release_date cycle_date eft_date validation_date entry_port
    entry_number export_place shipment_value_amount shipment_description entered_currency_code
    customs_number exchange_rate master_air_waybill_number epu entry_type cpc_code line_item_number
    goods_description entered_value duty_amount weight unit_of_measure item_quantity
    item_quantity_unit_of_measure import_tax_id declaration_number
    carrier_name_clinical_trial_identification_number_sds_id cccd_number cycle_number
    foreign_trade_reference_number job_number transport_mode tax_type tariff_code tariff_rate
    tariff_treatment_number contact_name class_number document_type office_number document_number
    duty_value total_value_for_duty excise_tax_amount excise_tax_rate gst_amount gst_rate
    order_in_council origin_country sima_access tax_value total_customs_amount
    {_numbered_columns("miscellaneous_line", 1, 5)} payor_role_code {_numbered_columns("miscellaneous_line", 7, 11)}
    duty_rate vat_basis_amount vat_amount vat_rate other_basis_amount other_amount other_rate
    other_customs_number_indicator other_customs_number customs_office_name
    package_dimension_unit_of_measure original_shipment_package_quantity corrected_zone
    tax_law_article_number tax_law_article_basis_amount original_tracking_number
    scale_weight_quantity scale_weight_unit_of_measure raw_dimension_unit_of_measure
    raw_dimension_length
    {_numbered_columns("bol", 1, 5)} {_numbered_columns("po", 1, 10)}
    nmfc detail_class freight_sequence_number declared_freight_class eori_number detail_keyed_dim
    detail_keyed_unit_of_measure detail_keyed_billed_dimension detail_keyed_billed_unit_of_measure
    original_service_description promo_discount_applied_indicator promo_discount_alias
    sds_match_level_cd sds_rdr_date sds_delivery_date sds_error_code
    {_numbered_columns("place_holder", 46, 48)} scc_scale_weight {_numbered_columns("place_holder", 50, 53)}
""".split()

EXPORT_WIDTH = len(COLUMN_NAMES)

# Zero-based positions of the export fields that the library parses.
FIELD_POSITIONS = {
    "account_number": 2,
    "invoice_date": 4,
    "invoice_number": 5,
    "invoice_currency_code": 9,
    "invoice_amount": 10,
    "transaction_date": 11,
    "lead_shipment_number": 13,
    "shipment_reference_number_1": 15,
    "shipment_reference_number_2": 16,
    "package_quantity": 18,
    "tracking_number": 20,
    "package_reference_number_1": 21,
    "package_reference_number_2": 22,
    "entered_weight": 26,
    "entered_weight_unit_of_measure": 27,
    "billed_weight": 28,
    "billed_weight_unit_of_measure": 29,
    "package_dimensions": 32,
    "zone": 33,
    "charge_category_code": 34,
    "charge_category_detail_code": 35,
    "charge_classification_code": 43,
    "charge_description_code": 44,
    "charge_description": 45,
    "transaction_currency_code": 50,
    "incentive_amount": 51,
    "net_amount": 52,
    "customer_reference_number": 65,
    "shipment_date": 116,
    "delivery_date": 121,
    "original_tracking_number": 200,
}

DATE_FIELDS = ("invoice_date", "transaction_date", "shipment_date", "delivery_date")
INTEGER_FIELDS = ("package_quantity",)
DECIMAL_FIELDS = (
    "entered_weight",
    "billed_weight",
    "invoice_amount",
    "incentive_amount",
    "net_amount",
)
MEASURE_FIELDS = INTEGER_FIELDS + DECIMAL_FIELDS
TYPED_FIELDS = DATE_FIELDS + MEASURE_FIELDS

# A line missing any of these fields cannot be posted to the ledger.
REQUIRED_FIELDS = ("invoice_number", "account_number", "net_amount")

# Shipper-supplied reference fields, highest priority first.
REFERENCE_FIELDS = (
    "shipment_reference_number_1",
    "shipment_reference_number_2",
    "package_reference_number_1",
    "package_reference_number_2",
    "customer_reference_number",
)
