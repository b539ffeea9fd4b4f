-- uses: address_places
SELECT ip, ip_num, country_code, country_name FROM address_places WHERE in_history
