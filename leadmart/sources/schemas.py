"""Schema definitions for the declared sources."""

# The six defect flags used by the standard estimator, mapped to their sheet and export headers.
MAIN_FLAGS = {
    "transmission": "Transmission",
    "engine": "Engine",
    "electrical": "Electrical",
    "brakes": "Brakes",
    "structural": "Structural",
    "hvac": "HVAC",
}

# All defect flags a case can have, mapped to their headers.
DEFECT_FLAGS = {
    **MAIN_FLAGS,
    "interior": "Interior",
    "exterior": "Exterior",
    "battery": "Battery",
    "suspension": "Suspension",
    "powertrain": "Powertrain",
    "fuel_system": "Fuel System",
    "emission": "Emission",
    "fuel_tank": "Fuel Tank",
    "steering": "Steering",
    "various_recalls": "Various recalls",
    "computer_system": "Computer System",
}

# Headers for all numeric feature columns of a case.
NUMERIC_TITLES = {"model_year": "Year", **DEFECT_FLAGS}

# Strings that represent null in manually maintained spreadsheets.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

_VEHICLE = "vehicle_entry string, make string, model string, " + ", ".join(
    f"{column} int" for column in NUMERIC_TITLES
)

SCHEMAS = {
    # Append-only log of contact versions. load_seq increases in append order.
    "contact_versions": """
        id string, createdat timestamp, updatedat timestamp, hs_lastmodifieddate timestamp,
        firstname string, lastname string, email string, phone string,
        hs_lead_status string, qualified_score string, marketing_organic_lead_status string,
        lifecyclestage string, hs_email_last_open_date string, hs_last_sales_activity_date string,
        num_notes string, hs_email_open string, hs_email_click string, num_contacted_notes string,
        utm_campaign string, utm_source string, utm_medium string, utm_term string,
        utm_content string, gclid string, crm_owner_id string, crm_team_id string,
        source_traffic string, message string, fax string, load_seq bigint, loaded_at timestamp
    """,
    # Raw responses from the CRM's paginated API. page_id increases in arrival order.
    "contact_pages": """
        page_id bigint, pull_id bigint, endpoint string, request_after string,
        fetched_at timestamp, http_status int, body string
    """,
    # The CRM's property catalogue.
    "contact_properties": "property_name string, property_label string",
    # Pagination cursors and watermarks saved by previous loads.
    "pull_state": "state_key string, after_cursor string, high_water string",
    # Lead owners. The first entry in teams is the primary team.
    "owners": "id string, userid bigint, firstname string, lastname string, teams array<string>",
    # Settled claims, used as the estimator's training data.
    "settlements": f"row_id bigint, case_id bigint, settled_on date, {_VEHICLE}, amount double",
    # Raw lines from CSV exports of additional settled claims.
    "settlement_csv": "line_id bigint, file_name string, line_text string",
    # Open claims to be scored by the estimator.
    "open_cases": f"case_id bigint, contact_id string, opened_at timestamp, {_VEHICLE}",
    # Manually maintained mapping from free text to a canonical make and model.
    "vehicle_lookup": "line_no bigint, original_entry string, make string, model string",
    # Coefficients of previously published estimators.
    "coefficient_sets": "set_name string, feature string, coefficient double",
}
