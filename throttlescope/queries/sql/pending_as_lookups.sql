-- uses: address_numbers
SELECT ip, in_history AS is_retry FROM address_numbers ANTI JOIN ip_as USING (ip)
